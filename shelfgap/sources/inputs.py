"""Input table schemas and their batch and streaming readers."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.sources.folders import is_folder

KEY_COLUMNS = "tenant string, store_hk string, item_hk string, sales_dt date"
VERSION_COLUMNS = f"{KEY_COLUMNS}, load_ts timestamp"

SCHEMAS = {
    "pos_daily": f"{VERSION_COLUMNS}, pos_qty decimal(15,2), pos_amt decimal(15,2), on_hand_qty decimal(15,2)",
    "unit_prices": f"{VERSION_COLUMNS}, unit_price decimal(15,2)",
    "external_forecasts": f"{VERSION_COLUMNS}, record_source string, baseline_qty decimal(15,2), model_id string",
    "store_hub": "store_hk string, store_nbr bigint",
    "item_hub": "item_hk string, item_nbr string",
    "load_log": "tenant string, sales_dt date, load_ts timestamp, marker_path string",
    "tenant_configs": (
        "tenant string, list_entry string, config_json string, low_expected_allowed boolean, "
        "company_id bigint, chain_id bigint"
    ),
    "store_visits": (
        "response_id bigint, visit_id bigint, callfile_id bigint, outlet_id bigint, chain_id bigint, "
        "chain_ref_external bigint, visit_date date, visit_deleted int, response_deleted int"
    ),
    "survey_answers": (
        "answer_id bigint, response_id bigint, variant_code int, parent_variant_code int, option_id bigint, "
        "control_product_id bigint, subject_product_id bigint, response_value string, answer_deleted int"
    ),
    "product_codes": "product_id bigint, company_id bigint, chain_id bigint, ref_external string",
    "retail_chains": "chain_id bigint, parent_chain_id bigint, full_name string",
    "intervention_rules": (
        "rule_id bigint, company_id bigint, option_id bigint, parent_variants string, child_variants string, "
        "intervention_group string, intervention string, day_start int, day_end int, intervention_rank int"
    ),
}
FACT_TABLES = ("pos_daily", "unit_prices", "external_forecasts")


def _table_property(name: str) -> property:
    return property(lambda inputs: inputs.read(name), doc=f"The ``{name}`` table.")


@dataclass(frozen=True)
class Inputs:
    """Reads input tables from a directory, where each ``<name>.parquet`` is a single file or a subdirectory.

    Files are listed on every access, so a long-lived instance picks up newly arrived data.
    """

    spark: SparkSession
    folder: str
    loaded_by: datetime | None = None

    pos = _table_property("pos_daily")
    prices = _table_property("unit_prices")
    forecasts = _table_property("external_forecasts")
    stores = _table_property("store_hub")
    items = _table_property("item_hub")
    load_log = _table_property("load_log")
    tenant_configs = _table_property("tenant_configs")
    visits = _table_property("store_visits")
    answers = _table_property("survey_answers")
    product_codes = _table_property("product_codes")
    chains = _table_property("retail_chains")
    rules = _table_property("intervention_rules")

    def as_loaded_by(self, cutoff_ts: datetime) -> "Inputs":
        """Return a point-in-time view of the inputs that excludes rows loaded after ``cutoff_ts``."""
        return replace(self, loaded_by=cutoff_ts)

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` with its declared schema, including all row versions."""
        return self._visible(
            self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read table ``name`` as a file stream, regardless of file age."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob, so use a glob to match a single file.
        path = (
            self.path(name)
            if is_folder(self.spark, self.path(name))
            else f"{self.folder}/{{{name}.parquet}}"
        )
        return self._visible(reader.parquet(path))

    def _visible(self, df: DataFrame) -> DataFrame:
        if self.loaded_by is None or "load_ts" not in df.columns:
            return df
        return df.filter(F.col("load_ts") <= self.loaded_by)
