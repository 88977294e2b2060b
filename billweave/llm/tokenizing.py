"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from billweave.llm.batches import Batches, map_batches
from billweave.llm.word_cache import WordCache

END_OF_DOCUMENT = 1

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MAX_TOKENIZER_FILE_BYTES = 256 << 20

# Each Python worker reuses its cache across tasks.
_word_cache = lru_cache(maxsize=1)(WordCache)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int = END_OF_DOCUMENT
    ) -> "Vocabulary":
        """Read a tokenizer file on the driver and broadcast it, so executors need no local copy."""
        if Path(path).stat().st_size > _MAX_TOKENIZER_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), end_id
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode each text as token ids and append ``end_id``. No other special tokens are added."""
        token_ids, ends = _word_cache(self.definition.value).encode(texts)
        return np.split(
            np.insert(token_ids, ends, self.end_id),
            (ends + np.arange(len(ends)) + 1)[:-1],
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[_TOKENIZER_DIR_ENV_VAR], name)


def checksum(token_ids: np.ndarray) -> int:
    """Compute the unsigned CRC-32 of token ids encoded as little-endian 32-bit integers."""
    return crc32(token_ids.astype("<i4", copy=False))


def with_checksum(df: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with an ``ids_crc32`` column holding their ``checksum``."""
    schema = df.drop("token_ids").withColumn("ids_crc32", lit(0).cast("bigint")).schema
    return map_batches(df, _checksums, schema.toNullable().toDDL())


def _checksums(batches: Batches) -> Batches:
    for batch in batches:
        token_ids, offsets = (
            batch["token_ids"].values.to_numpy(),
            batch["token_ids"].offsets.tolist(),
        )
        checksums = [
            checksum(token_ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
