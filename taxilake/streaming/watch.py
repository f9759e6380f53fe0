"""Which monthly files have landed, kept current while files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ingest import landed_file, run_available

SERVICES = ("yellow", "green", "fhv", "hvfhv")
# What file names call a service, where it is another word.
FILE_SERVICES = {"fhvhv": "hvfhv"}
REPORT = "service string, month string, files bigint, trips bigint, status string"


def month_report(files: DataFrame) -> DataFrame:
    """Files and trips per service and month, for all months from the first to the last that any file has.

    ``files`` has a row per landed file: service, month (``yyyy-MM``) and trips. A month
    is missing without a file, loaded with one and repeated with several.
    """
    first, last = (F.to_date(F.concat(end("month"), F.lit("-01"))) for end in (F.min, F.max))
    months = files.agg(F.sequence(first, last, F.expr("interval 1 month")).alias("m")).select(F.explode("m").alias("m"))
    services = F.explode(F.array(*map(F.lit, SERVICES))).alias("service")
    grid = months.select(services, F.substring(F.col("m").cast("string"), 1, 7).alias("month"))
    landed = files.groupBy("service", "month").agg(F.count("*").alias("files"), F.sum("trips").alias("trips"))
    count = F.coalesce("files", F.lit(0)).cast("bigint")
    status = F.when(count == 0, "missing").when(count == 1, "loaded").otherwise("repeated")
    return grid.join(landed, ["service", "month"], "left").select(
        "service", "month", count.alias("files"), F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), status.alias("status"))


def watch_months(spark: SparkSession, landing: str, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Takes in the trip files that are new in ``landing`` and returns the report of all landed so far.

    Files of all services may share the folder: only their column ``source_file`` is read, which
    names service and month. The stream's state holds one row per file, and its checkpoint in
    ``folder`` lets a later run go on without counting a file twice. The report is stored anew
    after each batch. A file without rows is not seen. A folder of parts counts as one file.
    """
    rows = spark.readStream.schema("source_file string").option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true").parquet(landing)
    word = F.regexp_extract("source_file", r"^([a-z]+)_tripdata_", 1)
    service = F.coalesce(F.create_map(*(F.lit(x) for pair in FILE_SERVICES.items() for x in pair))[word], word)
    files = rows.groupBy(service.alias("service"), F.regexp_extract("source_file", r"_tripdata_(\d{4}-\d{2})", 1).alias("month"),
                         landed_file(landing).alias("file")).agg(F.count("*").alias("trips"))

    def report(landed: DataFrame, batch: int) -> None:
        month_report(landed).write.mode("overwrite").parquet(f"{folder}/report")

    run_available(files, report, f"{folder}/checkpoint", output_mode="complete")
    return spark.read.schema(REPORT).parquet(f"{folder}/report")
