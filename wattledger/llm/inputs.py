"""Input tables, tokenizer paths and the pseudonym key for named queries and the corpus pipeline."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
KEY_SETTING = "spark.wattledger.pseudonym.secret"

_LOG = logging.getLogger(__name__)
_DEMO_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``. Required columns by table:

    documents: ``doc_id``, ``text``, ``lang``
    labels: ``doc_id``, ``quality``, ``toxic``
    embeddings: ``vec_id``, ``embedding``, ``label``
    pages: ``page_id``, ``url``, ``html``
    benchmark: ``item_id``, ``text``
    conversations: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's ``KEY_SETTING``, or else a public demo key meant only for trial runs."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    _LOG.warning(
        "%s is not set: anyone can undo pseudonyms under the public key", KEY_SETTING
    )
    return _DEMO_KEY
