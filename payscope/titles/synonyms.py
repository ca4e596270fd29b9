"""Group synonymous titles so that salaries for the same job are aggregated together.

A title's *job key* is the sorted set of its words after stripping the team suffix and accents,
correcting typos, expanding abbreviations and translating to English. Titles with the same key
form a group. Seniority and speciality words are preserved, so those jobs remain distinct.
"""

import json
import unicodedata
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
)

from payscope.functions.money import to_cents
from payscope.loads.cleaning import clean_columns, drop_missing_titles
from payscope.operators.fences import Fence
from payscope.operators.frames import FINGERPRINT_COLUMNS, null_safe_join
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.sources.scratch import materialize
from payscope.titles.counts import with_group_totals
from payscope.titles.glossary import (
    GLOSSARY,
    ROLE_WORDS,
    SENIORITY_WORDS,
    SPECIALITY_WORDS,
)
from payscope.titles.spelling import with_edit_patterns

# A word is treated as a typo if a word one edit away is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 10

# Only correct alphabetic words that are long enough for a typo to be detected.
_CORRECTABLE_PATTERN = r"\A[\p{L} ]{3,}+\z"
_MIN_CORRECTION_LENGTH = 4

_PART_SEPARATOR_PATTERN = r"(?U)\s[-–—|@]\s|[,:;]\s|[()\[\]]"
_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}+#]*+"

# Maps accented Latin letters to their base letters.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}


def synonym_groups(
    raw_df: DataFrame,
    glossary: Mapping[str, str] = GLOSSARY,
    rate: EuroRate = FALLBACK_RATE,
) -> DataFrame:
    """Return each cleaned title with its `job_key` and group statistics.

    These are the group's most frequent title, size and mean salary. The mean covers the
    `group_paid_rows` salaries that fall within the main load's outlier bounds.
    """
    salary_usd = col("salary_in_usd")
    outlier_bounds = Fence.of(clean_columns(raw_df, "salary_in_usd"), "salary_in_usd")
    salary_eur = when(outlier_bounds.keeps(salary_usd), rate.convert(salary_usd))
    titles = materialize(
        clean_columns(drop_missing_titles(raw_df), "job_title", "salary_in_usd")
        .groupBy("job_title")
        .agg(
            count("*").alias("n_rows"),
            count(salary_eur).alias("n_paid"),
            F.sum(salary_eur).alias("total"),
        )
        .withColumn("words", _extract_job_words(col("job_title"), glossary))
    )
    keyed_titles = null_safe_join(
        titles, _job_keys(titles, glossary), ["words"], "left"
    ).withColumn("job_key", coalesce("job_key", "job_title"))
    avg_salary = try_divide(F.sum("total"), F.sum("n_paid")).alias("group_avg_eur")
    n_salaries = F.sum("n_paid").alias("group_paid_rows")
    return with_group_totals(keyed_titles, "job_key", avg_salary, n_salaries).drop(
        "n_paid", "total", "words"
    )


def best_paid_jobs(groups: DataFrame, top_n: int = 10, min_rows: int = 20) -> DataFrame:
    """Return the top `synonym_groups` by mean salary, requiring at least `min_rows` salaries."""
    sort_cols = [desc("avg_eur"), "job_title"]
    is_canonical = col("job_title") == col("group_title")
    jobs = groups.filter(is_canonical & (col("group_paid_rows") >= min_rows)).select(
        "job_title",
        to_cents(col("group_avg_eur")).alias("avg_eur"),
        col("group_rows").alias("n_rows"),
        col("group_spellings").alias("n_spellings"),
    )
    top_jobs = jobs.dropna(subset=["avg_eur"]).orderBy(*sort_cols).limit(top_n)
    return top_jobs.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def _extract_job_words(title: Column, glossary: Mapping[str, str]) -> Column:
    """Extract the words from a title's first part and from any relevant later parts.

    A later part is relevant if it names a seniority, role or speciality, or if all preceding words
    are generic, as in `senior manager`. Other parts are assumed to be a team or location.
    """
    normalized = translate(
        title, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    normalized = regexp_replace(normalized, r"\p{InCombiningDiacriticalMarks}", "")
    cjk_words = [
        word for word in glossary if unicodedata.east_asian_width(word[0]) == "W"
    ]
    if cjk_words:
        normalized = regexp_replace(
            normalized, "|".join(sorted(cjk_words, key=len, reverse=True)), " $0 "
        )
    generic_words = _expand_with_synonyms([*SENIORITY_WORDS, *ROLE_WORDS], glossary)
    keywords = _expand_with_synonyms(
        [*SENIORITY_WORDS, *ROLE_WORDS, *SPECIALITY_WORDS], glossary, any
    )

    def append_if_relevant(acc: Column, part: Column) -> Column:
        words = regexp_extract_all(part, lit(_WORD_PATTERN), 0)
        is_relevant = arrays_overlap(words, keywords) | (
            size(array_except(acc, generic_words)) == 0
        )
        return when(is_relevant, concat(acc, words)).otherwise(acc)

    return aggregate(
        split(normalized, _PART_SEPARATOR_PATTERN),
        array().cast("array<string>"),
        append_if_relevant,
    )


def _expand_with_synonyms(
    keywords: list[str],
    glossary: Mapping[str, str],
    quantifier: Callable[[Iterable], bool] = all,
) -> Column:
    """Return `keywords` plus glossary words with `all` or `any` of their terms in `keywords`."""
    expansions = {
        word: expansion.split() for word, expansion in glossary.items() if expansion
    }
    synonyms = [
        word
        for word, terms in expansions.items()
        if quantifier(t in keywords for t in terms)
    ]
    return split(lit(" ".join([*keywords, *synonyms])), " ")


def _job_keys(titles: DataFrame, glossary: Mapping[str, str]) -> DataFrame:
    """Build the job key for each distinct `words` array with at least one non-stop word."""
    title_words = (
        titles.select("words")
        .distinct()
        .select("words", explode("words").alias("word"))
    )
    glossary_map = from_json(lit(json.dumps(dict(glossary))), "map<string, string>")
    corrected_words = split(coalesce("meant", "word"), " ")
    terms = split(coalesce(try_element_at(glossary_map, "word"), "word"), " ")
    return (
        null_safe_join(
            title_words, _find_typo_corrections(titles, glossary), ["word"], "left"
        )
        .select("words", explode(corrected_words).alias("word"))
        .select("words", explode(terms).alias("term"))
        .filter(col("term") != "")
        .groupBy("words")
        .agg(array_join(sort_array(collect_set("term")), " ").alias("job_key"))
    )


def _find_typo_corrections(titles: DataFrame, glossary: Mapping[str, str]) -> DataFrame:
    """Map each misspelled `word` to its correction (`meant`) using word frequencies in the titles.

    A correction may be two words if a space was omitted, as in `dataengineer`.
    """
    word, frequency = col("word"), col("n")
    bigrams = transform("words", lambda x, i: concat(x, lit(" "), get("words", i + 1)))
    word_counts = (
        titles.select(explode(concat("words", bigrams)).alias("word"), "n_rows")
        .filter(word.rlike(_CORRECTABLE_PATTERN))
        .groupBy(word)
        .agg(F.sum("n_rows").alias("n"))
        .filter(~word.contains(" ") | (frequency >= TYPO_FREQUENCY_RATIO))
    )
    candidate = when(length(word) >= _MIN_CORRECTION_LENGTH, struct(frequency, word))
    return (
        with_edit_patterns(materialize(word_counts), "word", "word", "n")
        .withColumn(
            "rival", F.max(candidate).over(Window.partitionBy(*FINGERPRINT_COLUMNS))
        )
        .filter(
            (col("rival.n") >= TYPO_FREQUENCY_RATIO * frequency) & ~word.isin(*glossary)
        )
        .groupBy(word)
        .agg(F.max("rival")["word"].alias("meant"))
    )
