"""Text encoders: the offline hashing encoder and a pluggable transformer encoder.

The hashing encoder (feature hashing, Weinberger et al. 2009) measures word
overlap, not meaning. Lower-casing and tokenising are built-in Spark
expressions. Python hashes each distinct token of an Arrow batch once, as most
tokens repeat, and scatters the signed hashes into dense vectors with one NumPy
``bincount`` over the whole batch.

The model encoder takes a tokenizer and a function from (ids, mask) to token
states, such as an ONNX session. Both are loaded once per Python worker and
reused for every batch. Pooling is the attention-mask-weighted mean of the
token states, with no normalisation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

DIM = 384
MAX_TOKENS = 512
# Unicode letters (category L) and numbers (category N): the token alphabet.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def all_tokens(text: Column) -> Column:
    """Maximal runs of letters and numbers of the lower-cased text; empty for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def tokens(text: Column, max_tokens: int = MAX_TOKENS) -> Column:
    """The first ``max_tokens`` tokens the encoder reads."""
    return F.slice(all_tokens(text), 1, max_tokens)


def token_hashes(toks: pa.Array) -> np.ndarray:
    """First 8 hex digits of each token's MD5, as an unsigned number."""
    coded = toks.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.array([int.from_bytes(md5(t, usedforsecurity=False).digest()[:4], "big") for t in distinct], dtype=np.int64)
    return hashes[coded.indices.to_numpy()]


def _scatter(dim: int):
    @arrow_udf("array<float>")
    def scatter(toks: pa.Array) -> pa.Array:
        n = len(toks)
        lengths = pc_lengths(toks)
        flat = token_hashes(toks.flatten())
        rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
        signs = np.where(flat < 2 ** 31, 1.0, -1.0)
        sums = np.bincount(rows * dim + flat % dim, weights=signs, minlength=n * dim).reshape(n, dim)
        with np.errstate(invalid="ignore", divide="ignore"):
            vecs = np.where(lengths[:, None] > 0, sums / np.maximum(lengths, 1)[:, None], 0.0)
        values = pa.array(vecs.astype(np.float32).ravel(), type=pa.float32())
        offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, values)
    return scatter


def pc_lengths(lists: pa.Array) -> np.ndarray:
    """Element counts of a list array, 0 for NULL lists."""
    import pyarrow.compute as pc
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def hashing_vector(text: Column, dim: int = DIM, max_tokens: int = MAX_TOKENS) -> Column:
    """The hashing encoder's vector of ``text``: ``dim`` floats, zeros without tokens."""
    return _scatter(dim)(tokens(text, max_tokens))


def zero_vector(dim: int = DIM) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


class ModelEncoder:
    """A transformer encoder: tokenizer plus a function giving last-layer token states.

    ``load`` returns ``(encode_batch, dim)`` where ``encode_batch(texts)`` maps a
    list of strings to ``(states [b, n, dim], mask [b, n])`` NumPy arrays, with
    the tokenizer's own truncation to ``max_tokens`` including special tokens.
    It runs on the executors, once per Python worker.
    """

    def __init__(self, load: Callable[[], tuple[Callable, int]], dim: int = DIM, batch_size: int = 32):
        self.load = load
        self.dim = dim
        self.batch_size = batch_size
        self.name = uuid.uuid4().hex

    def vector(self, text: Column) -> Column:
        load, name, dim, batch_size = self.load, self.name, self.dim, self.batch_size

        @pandas_udf("array<float>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encode_batch, _ = _worker_model(name, load)
            for texts in batches:
                out = [np.zeros(dim, dtype=np.float32)] * len(texts)
                todo = [i for i, t in enumerate(texts) if isinstance(t, str) and t != ""]
                for s in range(0, len(todo), batch_size):
                    idx = todo[s:s + batch_size]
                    states, mask = encode_batch([texts.iloc[i] for i in idx])
                    pooled = masked_mean(states, mask)
                    for row, i in enumerate(idx):
                        out[i] = pooled[row]
                yield pd.Series(out)
        return encode(text)


_MODELS: dict[str, tuple[Callable, int]] = {}


def _worker_model(name: str, load: Callable) -> tuple[Callable, int]:
    """The encoder's model, loaded by the first task of a Python worker that needs it."""
    if name not in _MODELS:
        _MODELS[name] = load()
    return _MODELS[name]


def masked_mean(states: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """sum_t mask[t] * states[t] / max(sum_t mask[t], 1e-9), in double, returned as float."""
    m = mask.astype(np.float64)
    summed = np.einsum("btd,bt->bd", states.astype(np.float64), m)
    return (summed / np.maximum(m.sum(axis=1), 1e-9)[:, None]).astype(np.float32)


def onnx_loader(model_dir: str, max_tokens: int = MAX_TOKENS) -> Callable[[], tuple[Callable, int]]:
    """Loader for an exported encoder folder holding ``tokenizer.json`` and ``model.onnx``."""
    def load():
        import onnxruntime
        from tokenizers import Tokenizer
        tok = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        tok.enable_truncation(max_tokens)
        tok.enable_padding()
        sess = onnxruntime.InferenceSession(f"{model_dir}/model.onnx")
        names = {i.name for i in sess.get_inputs()}

        def encode_batch(texts):
            enc = tok.encode_batch(texts)
            ids = np.array([e.ids for e in enc], dtype=np.int64)
            mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
            feeds = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in names:
                feeds["token_type_ids"] = np.zeros_like(ids)
            states = sess.run(None, feeds)[0]
            return states, mask
        return encode_batch, DIM
    return load
