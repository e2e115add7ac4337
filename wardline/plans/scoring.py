"""Jobs that apply a saved model without refitting.

The model's three tables are read from `model_dir`, which defaults to `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardline.functions.clinical import diagnosis_group
from wardline.functions.confusion import DEFAULT_THRESHOLD
from wardline.model.classifier import Model
from wardline.model.dataset import read_cohort
from wardline.model.evaluation import (
    model_destination,
    publish_evaluation,
    read_evaluation,
)
from wardline.model.importance import column_importance
from wardline.model.preprocessor import Preprocessor, load_text, find_unseen_categories
from wardline.model.statistics import input_drift
from wardline.operators.encounters import build_encounter_table
from wardline.sources.schemas import (
    COHORT,
    COUNT_COLUMNS,
    DIAGNOSIS_COLUMNS,
    ID_COLUMNS,
    TEXT_COLUMNS,
)
from wardline.sources.storage import output_folder
from wardline.sources.tables import read_raw_tables, read_table, write_table


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Predict the readmission probability for every encounter in the cohort."""
    model = Model.load(spark, model_dir or data_dir)
    scored_df = model.score(read_table(spark, data_dir, COHORT), threshold)
    predictions_df = scored_df.select("encounter_id", "probability", "predicted")
    return write_table(predictions_df, output_dir, "cohort_scores")


def score_raw_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Clean and join the raw tables and score every encounter in a single query plan."""
    model = Model.load(spark, model_dir or data_dir)
    encounters_df = _read_encounters_to_score(spark, data_dir)
    predictions_df = model.score(encounters_df, threshold).select(
        *ID_COLUMNS, "probability", "predicted"
    )
    return write_table(predictions_df, output_dir, "encounter_scores")


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Evaluate the model on the labelled cohort, and write its metrics and confusion matrix."""
    model = Model.load(spark, model_dir or data_dir)
    dataset = read_cohort(spark, data_dir)
    return publish_evaluation(
        model, dataset, threshold, output_folder(spark, output_dir)
    )


def publish_model_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Deliver the model with metrics.json and confusion_matrix.csv, and read those two back.

    WARDLINE_MODEL_DIR overrides the destination. Other files there are left alone.
    """
    folder = model_destination(spark, output_dir)
    model = Model.load(spark, model_dir or data_dir).detached()
    publish_evaluation(model, read_cohort(spark, data_dir), threshold, folder)
    model.save(folder)
    return read_evaluation(spark, folder)


def check_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the cohort and the encounters in the raw tables.

    As a rule of thumb, a drift index above 0.25 calls for retraining.
    """
    cohort_df = read_table(spark, data_dir, COHORT)
    current_df = _read_encounters_to_score(spark, data_dir)
    return input_drift(cohort_df, current_df, (*COUNT_COLUMNS, *TEXT_COLUMNS))


def apply_saved_preprocessor(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode the cohort with the same preprocessor that was used in training."""
    preprocessor = Preprocessor.load(spark, model_dir or data_dir)
    return preprocessor.entries(read_table(spark, data_dir, COHORT), "encounter_id")


def report_unseen_categories(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List the cohort's out-of-vocabulary categories, which the model can't use."""
    text_columns, vocabulary = load_text(spark, model_dir or data_dir)
    cohort_df = read_table(spark, data_dir, COHORT)
    return find_unseen_categories(
        cohort_df, [column.name for column in text_columns], vocabulary
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n_shuffles: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Compute each feature's importance as the drop in ROC AUC when its values are permuted."""
    model = Model.load(spark, model_dir or data_dir)
    return column_importance(model, read_cohort(spark, data_dir), n_shuffles, seed)


def _read_encounters_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_encounter_table(read_raw_tables(spark, data_dir)).withColumns(
        {name: diagnosis_group(col(name)) for name in DIAGNOSIS_COLUMNS}
    )
