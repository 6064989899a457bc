"""Token ids of whole documents, and their texts decoded from these ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm.batches import id_and_text, map_texts
from stationflow.llm.bpe import loaded, read_vocabulary


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text with the vocabulary file at ``vocabulary`` and decode the ids again.

    Returns one row for each row of ``docs``: doc_id, token_ids (binary,
    little-endian unsigned 32-bit integers) and decoded (string).  A null text
    counts as empty and has no ids; rows with equal or null ids stay apart.
    Other columns of ``docs`` are not read.  The file is read where the job is
    started and travels to the tasks, whatever folders these can see.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def work(_, texts: pa.Array) -> dict:
        coder = loaded(source.value)
        ids, at = coder.encode_batch(texts.to_pylist())
        own = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
        return {"token_ids": pa.array([i.tobytes() for i in own], pa.binary()),
                "decoded": pa.array([coder.decode(i) for i in own], pa.string())}

    return map_texts(id_and_text(docs), work, "doc_id bigint, token_ids binary, decoded string")
