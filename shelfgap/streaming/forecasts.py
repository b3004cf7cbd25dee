"""Streaming ingestion of external forecasts."""

from pyspark.sql import DataFrame

from shelfgap.sources.inputs import VERSION_COLUMNS, Inputs
from shelfgap.streaming.state import WEEK, StreamJob, by_week
from shelfgap.vocabulary import SERIES_DAY_KEY


class CurrentForecasts(StreamJob):
    """Maintains the latest forecast per key. A late-arriving older version never replaces a newer one."""

    follows = "external_forecasts"

    def __init__(self, inputs: Inputs, state_dir: str) -> None:
        super().__init__(inputs, state_dir)
        schema = f"{VERSION_COLUMNS}, baseline_qty decimal(15,2), model_id string"
        self.forecasts = self.log("forecasts", schema, SERIES_DAY_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.forecasts.append(by_week(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.forecasts.current().drop(WEEK)
