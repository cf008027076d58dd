"""Replay stored tables through a streaming job, as files that arrive in several deliveries."""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from barmart.schemas import TABLE_SCHEMAS
from barmart.scratch import new_scratch_folder
from barmart.session import scoped_settings
from barmart.sources.files import Folder
from barmart.sources.tables import stream_table_at


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    deliveries: int = 3,
) -> str:
    """Run ``start_query(*streams, home)`` over all rows of ``tables`` and return the ``home`` output folder.

    Rows are assigned to deliveries by a hash of file name and row index, so they arrive out of order and duplicates
    are spread across deliveries. The job stops after each delivery and resumes from its checkpoint for the next.
    """
    root = Folder(spark, new_scratch_folder(spark, "replay"))
    for name in tables:
        df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
        position_hash = F.hash("_metadata.file_name", "_metadata.row_index")
        assigned_df = df.withColumn("delivery", pmod(position_hash, lit(deliveries)))
        # One concurrent file writer per delivery lets tasks skip sorting their rows.
        with scoped_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": deliveries + 1}
        ):
            assigned_df.write.partitionBy("delivery").parquet(
                f"{root.path}/waiting/{name}"
            )
        Folder(spark, f"{root.path}/inbox/{name}").create()

    home = f"{root.path}/output"
    for delivery_id in range(deliveries):
        for name in tables:
            if root.exists(staging_path := f"waiting/{name}/delivery={delivery_id}"):
                root.move(staging_path, f"inbox/{name}/{delivery_id}")
        start_query(
            *[
                stream_table_at(spark, f"{root.path}/inbox/{name}", name)
                for name in tables
            ],
            home,
        ).awaitTermination()
    return home
