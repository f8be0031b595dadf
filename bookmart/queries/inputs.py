"""Access to the input tables in a data folder."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookmart.jobs import load
from bookmart.plans import marts, staging
from bookmart.schemas import INPUT_TABLES, RAW_TABLES, raw_table_name
from bookmart.scratch import create_scratch_folder
from bookmart.session import run_concurrently
from bookmart.sources import replay
from bookmart.sources.files import literal_path
from bookmart.sources.warehouse import TableLayout, Warehouse
from bookmart.sources.weather import parse_responses

# Query defaults: the last date with stored bookings, and the date they were loaded.
RUN_DATE = date(2025, 6, 30)
STORED_ON = date(2025, 7, 1)


class DataFolder:
    """Reader for a folder's input tables and the base models that most reports depend on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        path = literal_path(self.path(name))
        return self.spark.read.load(path, "parquet", INPUT_TABLES.get(name))

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_TABLES}

    def fact(self) -> DataFrame:
        return marts.fact_bookings(staging.bookings(self.table("raw_bookings")))

    def requests(self) -> DataFrame:
        """Return the fact table without post-request timestamps, which is cheaper to compute."""
        return marts.with_outcomes(staging.booking_requests(self.table("raw_bookings")))

    def customers(self) -> DataFrame:
        return staging.customers(self.table("raw_customers"))

    def workers(self) -> DataFrame:
        return staging.workers(self.table("raw_workers"))

    def weather(self) -> DataFrame:
        return staging.weather(self.table("raw_weather"))

    def parsed_responses(self) -> DataFrame:
        """Parse the logged weather responses.

        Parsing costs far more than reading, so repartition when there are fewer files than cores.
        """
        responses = self.table("weather_responses")
        parallelism = self.spark.sparkContext.defaultParallelism
        if len(responses.inputFiles()) < parallelism:
            responses = responses.repartition(parallelism, "response_id")
        return parse_responses(responses)

    def worker_history(self) -> DataFrame:
        return marts.dim_worker_history(
            marts.workers_snapshot(self.table("worker_extracts"))
        )

    def warehouse(self, *tables: str) -> Warehouse:
        """Create a scratch warehouse seeded with the given tables, without copying their files."""
        warehouse = Warehouse(self.spark, create_scratch_folder(self.spark))
        for name in tables:
            layout = load.RAW_LAYOUTS.get(name, TableLayout())
            warehouse.create(name, INPUT_TABLES[name], [self.path(name)], layout)
        return warehouse

    def delivery(self, *sources: str, whole_files: bool = False) -> str:
        """Replay the logged input of `sources` as files in a new delivery folder; return its path.

        Large CSV files are split into part files unless `whole_files` is set.
        """
        folder = create_scratch_folder(self.spark)
        write_tasks = [
            partial(self.deliver, source, folder, whole_files) for source in sources
        ]
        run_concurrently(self.spark, *write_tasks)
        return folder

    def deliver(self, source: str, folder: str, whole_files: bool = False) -> None:
        """Write the logged input of one source to a delivery folder."""
        if source == "weather":
            replay.restore_responses(
                self.table("weather_responses"), load.weather_path(folder)
            )
        else:
            lines = self.table(f"{source}_csv")
            schema = RAW_TABLES[raw_table_name(source)]
            replay.restore_delivery(
                lines, schema, load.csv_paths(folder)[source], whole_files
            )
