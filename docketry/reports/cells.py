"""Unpivot reports with different schemas into one long-format table to publish or compare runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from docketry.operators.ranking import parse_sort_order
from docketry.reports.standing import REPORT_SORT_ORDER
from docketry.schema import build_schema

CELL_SCHEMA = build_schema(
    report=StringType(),
    position=IntegerType(),
    field=StringType(),
    text_value=StringType(),
    number_value=DoubleType(),
)


def unpivot_to_cells(report_name: str, report_df: DataFrame) -> DataFrame:
    """Unpivot `report_df` to one row per cell. Its `position` column must hold the row number."""
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    cell_structs = [
        F.struct(
            F.lit(field).alias("field"),
            (F.col(field) if dtype == "string" else null_string).alias("text_value"),
            (null_double if dtype == "string" else F.col(field).cast("double")).alias(
                "number_value"
            ),
        )
        for field, dtype in report_df.dtypes
        if field != "position"
    ]
    return report_df.select(
        F.lit(report_name).alias("report"), "position", F.inline(F.array(*cell_structs))
    )


def build_standard_report_cells(reports: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return one long-format DataFrame of cells per standard report.

    Each report has at most ten rows or one row per year, so an unpartitioned window is safe.
    """
    cell_dfs = []
    for name, report_df in reports.items():
        position = F.row_number().over(
            Window.orderBy(parse_sort_order(*REPORT_SORT_ORDER[name]))
        )
        cell_dfs.append(
            unpivot_to_cells(name, report_df.withColumn("position", position))
        )
    return cell_dfs
