"""Words of a text and the Arrow plumbing that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commodex.session import work_dir

# Lower-cases A-Z, keeps digits, letters and every byte of a non-ASCII character,
# and turns all other characters into blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Cuts the lineage: a lost executor does not bring the work before it back.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_columns(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``text`` renamed, and the columns that undo it.

    Between the two, columns can be added without replacing any of the same name.
    """
    names = {c: "text" if c == "text" else f"own_{c}" for c in docs.columns}
    return docs.toDF(*names.values()), [F.col(new).alias(old) for old, new in names.items()]


def fold(doc_id: str | Column, folds: int) -> Column:
    """crc32 of the id's decimal text, modulo ``folds``; a null id counts as empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def map_texts(docs: DataFrame, build: Callable, added: str, text: str = "text",
              keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns named in the DDL string ``added``, computed from whole texts.

    ``build()`` runs once per task and returns a function from a list of texts in
    UTF-8 (null: empty) to one list or array per added column. The columns in
    ``keep`` (default: all) pass through; an added column replaces one of its name.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    types = pa.schema([(f.name, arrow_type(f.dataType.simpleString())) for f in new.fields])
    inputs = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                made = compute(part.column(len(kept)).to_pylist())
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, t.type) for x, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(part.columns[:len(kept)] + arrays, names=schema.names)

    return inputs.mapInArrow(run, schema)


def arrow_type(name: str) -> pa.DataType:
    """The Arrow type of a Spark type given by its short name."""
    if name.startswith("array<"):
        return pa.list_(arrow_type(name[6:-1]))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
            "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}[name]
