"""DataFrame helpers that PySpark lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Check whether automatic broadcast joins are enabled for the session."""
    return spark._jconf.autoBroadcastJoinThreshold() > 0


def inputs_exceed_broadcast_threshold(df: DataFrame) -> bool:
    """Check whether a batch query's total input size exceeds the auto-broadcast join threshold."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return size_bytes > df.sparkSession._jconf.autoBroadcastJoinThreshold()
