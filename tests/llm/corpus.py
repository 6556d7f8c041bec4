"""Small test corpora. All words, languages and sources are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "ka": ["ka", "ki", "to", "mu", "na", "shi", "ro"],
    "wr": ["wr", "sch", "ein", "ung", "ber", "ä", "ß"],
    "ou": ["ou", "é", "que", "lle", "eau", "tion", "ç"],
}

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row row_key id block slot rank kept count copy others prediction spans score weight position
    name stream length piece start ids offset sequence_id fingerprint content payload _lane a.b
""".split()

_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    """Generate random text with ``num_words`` words."""
    syllable_counts = rng.choices((1, 2, 3, 4), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in a text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents(long_doc_words: int = 20_000) -> list[tuple]:
    """Build documents with duplicate texts and rows, shared passages, nulls, ties and long text."""
    rng = random.Random(5)
    langs = rng.choices(list(SYLLABLES), k=30)
    texts = [generate_text(rng, rng.randint(1, 150), lang) for lang in langs]
    base = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    texts += [
        base,
        base,
        base.replace(" ", " \t\n", 3),
        base.upper(),
        base.replace(" ", "", 1),
    ]
    texts += [
        replace_random_words(rng, base, num_edits) for num_edits in (1, 2, 4, 6, 9, 30)
    ]
    texts += [
        f"{generate_text(rng, 40)} {passage}\n{generate_text(rng, num_words)}"
        for num_words in (0, 5, 70)
    ]
    texts += [
        f"{passage} between {passage}",
        "la " * 36,
        "b" * 9000,
        "b" * 60,
        "ho hum " * 400,
    ]
    texts += [
        None,
        None,
        "",
        " \r\n\v\f\t",
        " ",
        "12 + 34",
        "Hi",
        "hi",
        "一二三 😀 " * 30,
        "\0",
    ]
    texts += [f"{generate_text(rng, long_doc_words)} {passage}"]
    langs += ["ka"] * (len(texts) - len(langs))
    ids = rng.sample(range(-20, 500), len(texts) - 1) + [2**62 + 1]
    sources = rng.choices(["web", "web", "books", None], k=len(texts))
    rows = list(zip(ids, texts, langs, sources))
    null_id_rows = [
        (None, base, None, None),
        (None, generate_text(rng, 50), None, "web"),
    ]
    return rows + [rows[3], rows[30], rows[30]] + null_id_rows


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text and optionally language and source."""
    records = [dict(zip(_COLUMNS, row)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(_COLUMNS))
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's own columns."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_duckdb_query(sql: str, **tables: DataFrame) -> Counter:
    """Run a DuckDB query over the given DataFrames and return its rows as a multiset."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return Counter(connection.execute(sql).fetchall())
