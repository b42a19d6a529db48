"""Sample texts and datasets for the tests. All languages, low-quality texts and malformed rows are synthetic."""

import random
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import assert_matches_relation

SYLLABLES = {
    "north": "sk ar ulf hej bor gen vi ik tra øy".split(),
    "south": "la mi no ció pe que ra ta es ña".split(),
    "east": "ка ро ми ст во не да лю жи по".split(),
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row group key label weight score predicted lang_pred held_out shard slot size piece start length ids offset "
    "digest node root kept identity n_words n_tokens sections tags decoded"
).split()


def prose(seed, n_words=80, lang="north"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(seed, lang="north"):
    words = prose(seed, lang=lang).split()
    variants = [
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        words[:4] * 20,
    ]
    return " ".join(variants[seed % 3])


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\nlate start",
    "12 34 !?",
    "x",
    "a a a a a",
    "same\nsame\n\n\nsame \nsame\r\n",
    "It's <|endoftext|> naïve\u00a0cafe\u0301 \u0301ΟΔΟΣ İ\x00\x1f\x85 end  ",
    "漢字かな \U0001f600\U0001d49c ﬁ",
    "ab" * 3_000,
    " " * 700 + "x",
    prose(1, 20_000),
    prose(2),
    prose(2),
]


def make_document(doc_id, text, lang="north"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": "web",
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents():
    """Return one document per edge-case text, plus an all-null row, a null ID, a duplicate row and a duplicate ID."""
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        {},
        make_document(None, prose(3)),
        *[make_document(-7, prose(4))] * 2,
        make_document(-7, prose(5), lang=None),
    ]


def make_documents_df(spark, rows, clashing=False):
    table = pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA)
    return spark.createDataFrame(
        _with_conflicting_columns(table) if clashing else table
    )


def make_texts_df(spark, texts):
    return make_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def write_data_folder(folder, documents=(), labels=(), embeddings=()):
    """Write the tables to `folder` as Parquet, with extra columns to test for column name collisions."""
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "embeddings": (embeddings, EMBEDDINGS_SCHEMA),
    }
    folder.mkdir(exist_ok=True)
    for name, (rows, schema) in tables.items():
        pq.write_table(
            _with_conflicting_columns(pa.Table.from_pylist(list(rows), schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_job_matches_sql(spark, job, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    query = (files("playmart.llm") / "sql" / f"{job.__name__}.sql").read_text()
    assert_matches_relation(job(spark, data_dir), connection.sql(query))


def _with_conflicting_columns(table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    return table
