"""Streaming deduplication of redelivered runs."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf


def deduplicate_run_stream(runs: DataFrame) -> DataFrame:
    """Deduplicate a stream of runs by ``row_sha2``, regardless of how late duplicates arrive.

    Spark's streaming deduplication shuffles all duplicates of a run to one task, and no built-in streaming
    operator can reduce them map-side. Duplicates within each Arrow batch are therefore dropped before the
    shuffle, so a burst of redeliveries does not overload that task.
    """

    @pandas_udf("boolean")
    def is_first_in_batch(hashes: pd.Series) -> pd.Series:
        return ~hashes.duplicated()

    return runs.where(
        is_first_in_batch.asNondeterministic()("row_sha2")
    ).dropDuplicates(["row_sha2"])
