"""French text reports for the standard analyses. Null values are rendered as `-`."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    posexplode,
    when,
)

from payscope.analyses.overview import COMPARED_LEVELS
from payscope.functions.text import upper_case
from payscope.operators.frames import create_literal_df, union_all
from payscope.rates.current import EuroRate
from payscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Report line templates.
TITLE_LINE = "📊 %s: %s€ (Nombre de postes: %s)"
LEVEL_LINE = "📊 Niveau : %s"
MODE_LINE = "📊 Mode : %s"
MEAN_LINE = "   → Salaire moyen : %s€"
OVERALL_MEAN_LINE = "   → Salaire moyen global : %s€"
RANGE_LINE = "   → Fourchette : %s€ - %s€"
STDDEV_LINE = "   → Écart-type : %s€"
POSTS_LINE = "   → Nombre de postes : %s"
POSTS_AND_SHARE_LINE = "   → Nombre de postes : %s (%s%% du total)"
LEVEL_MEANS_LINE = "   → Moyenne par niveau :"
LEVEL_MEAN_LINE = "      • %s : %s€"

RATE_LINE = "1 USD = {value} EUR ({source})"
RATE_SOURCES = {"service": "taux du service", "fallback": "taux de secours"}
HEADINGS = (
    "Les postes les mieux payés",
    "Salaires par niveau",
    "Salaires par mode de travail",
)

_LINE_ORDER = ("section", "place", "line_no")


def format_title_lines(titles_df: DataFrame) -> DataFrame:
    """Format each row of `best_paid_titles` as one line."""
    line = format_string(
        TITLE_LINE, _or_dash(col("job_title")), _format_euros("avg_eur"), "n_rows"
    )
    return titles_df.select("place", line.alias("line"))


def format_experience_lines(levels_df: DataFrame) -> DataFrame:
    """Format each row of `experience_statistics` as a five-line block."""
    return _explode_lines(
        levels_df,
        format_string(LEVEL_LINE, _or_dash(upper_case(col("experience_level")))),
        format_string(MEAN_LINE, _format_euros("avg_eur")),
        *_format_dispersion_lines(),
        format_string(POSTS_LINE, "n_rows"),
    )


def format_work_mode_lines(modes_df: DataFrame) -> DataFrame:
    """Format each row of `work_mode_statistics` as a block, omitting null or zero level means."""
    level_mean_lines = [
        when(
            col(f"avg_{level}") != 0,
            format_string(
                LEVEL_MEAN_LINE, lit(level.capitalize()), _format_euros(f"avg_{level}")
            ),
        )
        for level in COMPARED_LEVELS
    ]
    return _explode_lines(
        modes_df,
        format_string(MODE_LINE, _or_dash(col("mode_label"))),
        format_string(OVERALL_MEAN_LINE, _format_euros("avg_eur")),
        *_format_dispersion_lines(),
        format_string(POSTS_AND_SHARE_LINE, "n_rows", col("pct_rows").cast("string")),
        lit(LEVEL_MEANS_LINE),
        *level_mean_lines,
    )


def build_full_report(analyses_df: DataFrame, rate: EuroRate) -> DataFrame:
    """Build the `standard_analyses` report: the exchange rate, then a titled section for each."""

    def select_analysis(name: str, key_col: str) -> DataFrame:
        return analyses_df.filter(col("analysis") == name).withColumnRenamed(
            "group_value", key_col
        )

    sections = [
        format_title_lines(select_analysis("title", "job_title")),
        format_experience_lines(select_analysis("experience", "experience_level")),
        format_work_mode_lines(select_analysis("work_mode", "work_setting")),
    ]
    rate_line = RATE_LINE.format(value=rate.value, source=RATE_SOURCES[rate.source])
    header_rows = enumerate([rate_line, *(f"\n# {heading}" for heading in HEADINGS)])
    return union_all(
        create_literal_df(
            analyses_df.sparkSession, header_rows, "section: int, line: string"
        ),
        *(
            lines_df.withColumn("section", lit(n))
            for n, lines_df in enumerate(sections, start=1)
        ),
    )


def write_report(lines_df: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Overwrite a text table with the ordered report lines as a single UTF-8 file."""
    sort_cols = [name for name in _LINE_ORDER if name in lines_df.columns]
    sorted_df = lines_df.coalesce(1).sortWithinPartitions(*sort_cols).select("line")
    written_df = warehouse.replace(table, sorted_df, file_format="text")
    logger.info("Wrote %s to %s", table, ", ".join(written_df.inputFiles()))


def _explode_lines(df: DataFrame, *lines: Column) -> DataFrame:
    return (
        df.select("place", posexplode(array(*lines)).alias("index", "line"))
        .filter(col("line").isNotNull())
        .select("place", (col("index") + 1).alias("line_no"), "line")
    )


def _format_dispersion_lines() -> list[Column]:
    return [
        format_string(RANGE_LINE, _format_euros("min_eur"), _format_euros("max_eur")),
        format_string(STDDEV_LINE, _format_euros("stddev_eur")),
    ]


def _format_euros(col_name: str) -> Column:
    """Format as whole euros, truncated towards zero, with a space in place of a plus sign."""
    whole_euros = col(col_name).cast("bigint")
    return _or_dash(when(whole_euros.isNotNull(), format_string("% d", whole_euros)))


def _or_dash(text: Column) -> Column:
    return coalesce(text, lit("-"))
