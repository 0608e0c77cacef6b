"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists (name, function); each function takes (spark, docs, folder of
tables) and returns what it keeps with the columns of ``docs``, the last one the
pieces of the packed sequences. ``run`` applies them to the folder's documents and
writes each stage's result to the shared folder, where the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbvitals.llm import mixing, packing, pii, quality_rules, simhash
from dbvitals.llm.common import read_corpus, stored
from dbvitals.llm.jobs import default_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the base rules and the rules learned from the labels keep.

    Documents without words go, NULL texts too. Repeated rows are judged alike.
    """
    return quality_rules.kept(docs, quality_rules.learn_rules(docs, read_corpus(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id, a NULL id last.

    Documents without words, NULL texts too, are near duplicates of each other; of
    repeated rows one stays.
    """
    return simhash.one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew.

    A NULL text stays NULL. Repeated rows are masked alike.
    """
    return pii.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    NULL is a source of its own. Equal ids and texts have equal places in the mix,
    so repeated rows are taken alike. Documents without words have no size and so
    no say in the mix, but are taken by the same rule.
    """
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in sequences of 4096; a NULL or empty text has only its end id."""
    return packing.packed(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
