SELECT
    model_version,
    unnest(['actual_0', 'actual_1']) AS actual_class,
    unnest([tn, fn]) AS pred_0,
    unnest([fp, tp]) AS pred_1
FROM {{threshold_metrics}}
