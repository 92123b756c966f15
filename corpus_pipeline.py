"""Turns a table of raw documents into token ids for training a language model.

Each stage keeps or changes whole documents of the stage before it: toxic documents go,
then those of poor quality, then all but one of each group of near copies; benchmark
passages are cut out, and what is left is encoded. ``run`` writes every stage as Parquet, so
a lost executor repeats one stage at most, and so does a restart that names the same folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm import bpe, decontamination, near_duplicates, quality, toxicity
from commodex.llm.texts import fold, own_columns, read_table
from commodex.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic; a quarter of the labels stays unseen, for measuring."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"), fold("doc_id", 4) != 2)
    renamed, own = own_columns(docs)
    return toxicity.score_toxicity(renamed, model).where(F.col("score") < toxicity.CUTOFF).select(*own)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality; a fifth of the labels stays unseen, for measuring."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"), fold("doc_id", 5) != 0)
    renamed, own = own_columns(docs)
    return quality.score_quality(renamed, model).where(F.col("score") >= quality.CUTOFF).select(*own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.deduplicate(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark's items."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids; ``text`` is what the ids decode to."""
    tokenizer = bpe.read_tokenizer()
    tokens = bpe.encode_texts(docs, tokenizer, keep=[c for c in docs.columns if c != "text"])
    return bpe.decode_ids(tokens, tokenizer, "text").withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("BPE encoding", encode),
]


def finished(spark: SparkSession, folder: str) -> str | None:
    """The newest complete table among the folders whose names begin like ``folder``, if there is one."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return max(((f.getModificationTime(), f.getPath().getParent().toString()) for f in found), default=(0, None))[1]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Applies all stages to the documents of a folder; the encoded documents.

    The stages' tables go to ``folder``, by default a new one under the session's checkpoint
    folder. Stages that are complete there are not repeated.
    """
    folder, docs = folder or work_dir(spark, "corpus_pipeline"), read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = finished(spark, f"{folder}/{place}")
        if path is None:
            path = f"{folder}/{place}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
