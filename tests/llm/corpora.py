"""Small test corpora and helpers. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import fetch_sql_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "sk va rn ul ek tor fj ald ing vik",
    "south": "la mi no ri ta pe lu co sa gio",
    "east": "да ко ви ше ну ра ло ме ти зо",
}
# Nonsense words that stand in for insults in these tests.
INSULTS = ["grox", "blargh", "zzyxfool", "wretchkin", "dunderpate"]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    identity document record id copies content weight leader winner kept Keep_Id removed size
    pattern band draw fingerprint first root spans score items contaminated start ids a.b _salt
""".split()


def generate_text(seed, num_words, language="south"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_toxic_text(seed, num_words):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(max(3, num_words // 60)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def row(doc_id, text, lang="south", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_ROWS = [
    row(1, generate_text(1, 80)),
    row(1, generate_text(1, 80)),
    row(2, generate_text(1, 80).upper(), source="books"),
    row(3, generate_text(3, 60, "north"), "north"),
    row(3, generate_text(4, 70), source=None),
    row(4, None),
    row(5, "", None),
    row(6, " \t\r\n"),
    row(7, generate_text(7, 60_000) + " " + generate_text(1, 80), source="books"),
    row(8, "naïve  café 😀\x00 ÉCOLE İß"),
    row(-9, "12 + 30"),
    row(None, generate_text(4, 70)),
    row(None, generate_text(10, 50, "east"), "east"),
    (None, None, None, None, None),
]


def documents(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def with_conflicting_columns(docs):
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_passes_columns_through(result_df, besides=()):
    """Assert that column names are unique and the extra columns not in `besides` are unchanged."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    passthrough_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name.lower() not in besides
    ]
    assert {
        value
        for record in result_df.select(passthrough_cols).collect()
        for value in record
    } == {"mine"}


def read_sample_texts(data_dir):
    return dict(
        fetch_sql_rows(
            data_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
        )
    )
