"""Small test corpora. All texts, duplicates and corruptions are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = ["ka", "lo", "mi", "ter", "on", "é", "st", "un", "ña", "ri", "ß", "the"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "ONE",
    " one\n",
    "two  words ",
    "\x00 nul \x1c\x1f separators \x85 and    odd spaces　 here",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b <0x41>",
    "▁marked ▁ ▁▁ spaces▁",
    "é İstanbul ΟΔΟΣ ǅ ŉ ﬁ 📈📈 数据工程师 данные \U000e0041",
    "it's I'LL 'twas... 1,234.5 e.g., a.b\r\n\r\n\n  {\r\n};\r" + " " * 70 + "x",
    "a" * 700,
    "ab " * 400,
]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    separators = rng.choices(
        [" ", ", ", ". ", ".\n", "\t", "  "], [40, 3, 3, 1, 0.3, 0.3], k=n_words
    )
    return "".join(
        word + sep for word, sep in zip(words(rng, n_words), separators)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for new_word in words(rng, n_edits):
        tokens[rng.randrange(len(tokens))] = new_word
    return " ".join(tokens)


def build_corpus() -> dict[int, str | None]:
    """Build a synthetic corpus keyed by document ID.

    It includes edge cases, a very long text, exact duplicates, chains of near-duplicates and a
    passage shared by many documents.
    """
    rng = random.Random(0)
    base_texts = [
        generate_text(rng, rng.choice([3, 19, 20, 21, 60, 200])) for _ in range(40)
    ]
    passage = generate_text(rng, 60)
    line = generate_text(rng, 11)
    chain = [generate_text(rng, 300)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *base_texts,
        *base_texts[:8],
        *[base_texts[-1]] * 20,
        *chain,
        *(apply_random_edits(rng, chain[0], n_edits) for n_edits in range(1, 20)),
        *(
            f"{generate_text(rng, 30)} {passage}\n{generate_text(rng, n)}"
            for n in range(25)
        ),
        *(
            f"{generate_text(rng, 20)}\n{line}\n{generate_text(rng, 20)}"
            for _ in range(25)
        ),
        f"{passage} {passage.upper()} {passage}",
        generate_text(rng, 20_000) + " " + base_texts[9],
    ]
    ids = [-(2**63), -5, 2**63 - 1, *rng.sample(range(10**12), len(texts) - 3)]
    return dict(zip(rng.sample(ids, len(ids)), texts))


def create_documents_df(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from a mapping or from (doc_id, text) pairs."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    ids = [pair[0] for pair in pairs]
    texts = [pair[1] for pair in pairs]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(n_partitions)
