"""End-to-end pipeline from raw logs to an evaluated model: extract, features and training."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import Day, DayRange, day_folder
from ebbtide.learning.forest import ForestSettings
from ebbtide.operators.labels import LABEL_PERIOD
from ebbtide.plans.extract import get_completed_attempts, extract_days
from ebbtide.plans.features import build_features
from ebbtide.plans.layout import OutputPaths, ReportTables
from ebbtide.plans.training import train_from_saved_features
from ebbtide.sources.day_folders import DayFolders
from ebbtide.sources.files import HadoopFileSystem
from ebbtide.sources.sinks import overwrite_table

log = logging.getLogger(__name__)


def run_end_to_end(
    spark: SparkSession,
    raw_root: str,
    store_root: str,
    output_root: str,
    app_keys: Sequence[str],
    app_key: str,
    watch_day: Day,
    period: int,
    settings: ForestSettings = ForestSettings(),
    retained_ratio: float = 0.5,
    label_period: int = LABEL_PERIOD,
    reports: ReportTables | None = None,
) -> DataFrame:
    """Extract `app_keys` around the watch day, then build features and train a forest for `app_key`.

    Stage completion markers are keyed by the run's parameters and the extract attempts it read. An interrupted
    run resumes from the first incomplete day or stage; if a day was re-extracted in the meantime,
    the downstream stages are rerun. Returns the training report with the extract's row count as its first column.
    """
    outputs = OutputPaths(output_root)
    fs = HadoopFileSystem(spark, output_root)
    store = DayFolders(spark, store_root)
    days = DayRange.around(watch_day, period, label_period)
    extract_days(spark, raw_root, store, days.first, days.last, app_keys, resume=True)

    run_signature = repr(
        (
            get_completed_attempts(store, days),
            app_key,
            period,
            settings,
            retained_ratio,
            reports,
        )
    )
    stages_dir = f"{output_root}/stages/{day_folder(watch_day)}-{hashlib.sha256(run_signature.encode()).hexdigest()[:12]}"

    if not fs.exists(f"{stages_dir}/features"):
        build_features(
            spark,
            store,
            output_root,
            app_key,
            watch_day,
            period,
            features=settings.features,
            reports=reports,
        )
        fs.write_text(f"{stages_dir}/features")

    if not fs.exists(f"{stages_dir}/training"):
        feature_path = outputs.features(watch_day, period)
        run = train_from_saved_features(
            spark,
            feature_path,
            store,
            output_root,
            app_key,
            watch_day,
            settings,
            retained_ratio,
            label_period,
        )
        run.save_forest(output_root)
        extract_rows = (
            F.lit(store.scan(days).count()).cast("long").alias("extract_rows")
        )
        overwrite_table(run.report.select(extract_rows, "*"), f"{stages_dir}/report")
        fs.write_text(f"{stages_dir}/training", run.run_id)
    else:
        log.info(
            "all stages were finished by run %s", fs.read_text(f"{stages_dir}/training")
        )
    return spark.read.parquet(f"{stages_dir}/report")
