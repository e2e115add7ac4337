SELECT encounter_id, 1 / (1 + exp(-logit)) AS probability, (probability >= 0.5)::INT AS predicted
FROM {{saved_model_logits}}
