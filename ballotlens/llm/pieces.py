"""SentencePiece models on the tokenizers library: encode and decode text columns in bulk.

The model file is read here, field by field, and rebuilt from tokenizers parts:
the normaliser, the ``▁`` that stands for spaces, unigram scores or pair merges,
and byte fallback. Token ids are those of the model file.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from ballotlens.llm.inputs import corpus_table
from ballotlens.llm.words import text_blocks

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
BATCH_BYTES = 1 << 20
LINE_WORDS = 200

# Piece kinds and model kinds of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, PAIR_MERGES = 1, 2


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 0x7F) << shift
        at, shift = at + 1, shift + 7
        if byte < 0x80:
            return value, at


def read_fields(data: bytes) -> dict[int, list]:
    """The fields of one protobuf message by number: ints, or bytes for everything else."""
    fields: dict[int, list] = {}
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        if key & 7 == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at : at + size], at + size
        fields.setdefault(key >> 3, []).append(value)
    return fields


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizers pipeline that gives the same ids as the SentencePiece model."""
    top = read_fields(model)
    pieces = []
    for raw in top[1]:
        piece = read_fields(raw)
        score = float(np.frombuffer(piece[2][0], "<f4")[0]) if 2 in piece else 0.0
        pieces.append((piece[1][0].decode("utf-8"), score, piece.get(3, [NORMAL])[0]))
    trainer = read_fields(top.get(2, [b""])[0])
    rules = read_fields(top.get(3, [b""])[0])
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    fallback = any(kind == BYTE for _, _, kind in pieces)

    if trainer.get(3, [UNIGRAM])[0] == PAIR_MERGES:
        tokenizer = Tokenizer(_merge_model(pieces, unknown, fallback))
    elif trainer.get(3, [UNIGRAM])[0] == UNIGRAM:
        # Text never matches these pieces: normalised text has no plain space, which starts their names here.
        hidden = (UNKNOWN, CONTROL, UNUSED)
        scores = [(f" {piece}" if kind in hidden else piece, score) for piece, score, kind in pieces]
        tokenizer = Tokenizer(models.Unigram(scores, unk_id=unknown, byte_fallback=fallback))
    else:
        raise ValueError("only unigram and pair-merge models are supported")

    steps = []
    if rules.get(2, [b""])[0]:
        steps.append(normalizers.Precompiled(rules[2][0]))
    if rules.get(4, [1])[0]:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.get(3, [1])[0]:
        steps.append(normalizers.Prepend(SPACE))
    steps.append(normalizers.Replace(" ", SPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)
    # Words can be encoded one by one, and remembered, unless a piece reaches over a word's end.
    splits = []
    if _words_stand_alone(piece for piece, _, _ in pieces):
        splits.append(pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*|^[^{SPACE}]+"), "isolated"))
    if fallback and isinstance(tokenizer.model, models.Unigram):
        # Text that looks like the name of a byte piece is cut, so that it is not taken for the byte.
        splits.append(pre_tokenizers.Split(Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"))
    if splits:
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splits)
    restore = [decoders.Replace(f" {piece}", "") for piece, _, kind in pieces if kind == CONTROL]
    restore += [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
    if rules.get(3, [1])[0]:
        restore.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(restore)
    return tokenizer


def _words_stand_alone(pieces: Iterable[str]) -> bool:
    return not any(SPACE in piece.lstrip(SPACE) for piece in pieces)


def _merge_model(pieces: list[tuple[str, float, int]], unknown: int, fallback: bool) -> models.BPE:
    """Every way to join two pieces to a third, best score of the third first."""
    ids = {piece: i for i, (piece, _, _) in enumerate(pieces)}
    merges = []
    for piece, score, kind in pieces:
        if kind in (NORMAL, USER_DEFINED):
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in ids and right in ids:
                    merges.append((-score, ids[left], ids[right], left, right))
    merges.sort()
    return models.BPE(
        ids, [m[3:] for m in merges], unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback
    )


class BulkEncoder:
    """Encodes many texts at a time, each distinct word once where words stand alone.

    Words stand alone if no piece reaches over a word's end and the normaliser has
    no character table. Texts with leading, repeated or literal ``▁`` spaces are
    encoded whole. At most ``cache_size`` words are remembered.
    """

    def __init__(self, model: bytes, cache_size: int = 150_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"  # batches run on the library's own threads
        self.tokenizer = build_tokenizer(model)
        rules = read_fields(read_fields(model).get(3, [b""])[0])
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.by_word = _words_stand_alone(names) and not rules.get(2, [b""])[0]
        self.by_word &= rules.get(3, [1])[0] == 1 and rules.get(4, [1])[0] == 0
        self.cache_size = cache_size
        self.starts_word = np.array([name.startswith(SPACE) for name in names])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.changed: set[str] = set()
        if self.by_word:
            space = self.tokenizer.token_to_id(SPACE)
            self.by_word = space is not None
            self.known[""] = np.array([space or 0], dtype=np.int32).tobytes()

    def encode_whole(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Each text's ids as 32-bit integers, and whether they decode to the text."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [np.array(i, dtype=np.int32).tobytes() for i in ids], [a == b for a, b in zip(texts, decoded, strict=True)]

    def _learn(self, new: list[str]) -> None:
        """Encode new words in lines of LINE_WORDS; a piece that starts with a space starts a word."""
        lines = [" ".join(new[i : i + LINE_WORDS]) for i in range(0, len(new), LINE_WORDS)]
        encoded, same = self.encode_whole(lines)
        ids = np.frombuffer(b"".join(encoded), dtype=np.int32)
        places = [*np.flatnonzero(self.starts_word[ids]).tolist(), len(ids)]
        data = ids.tobytes()
        self.known.update((w, data[4 * a : 4 * b]) for w, a, b in zip(new, places, places[1:], strict=False))
        for i in (i for i, s in enumerate(same) if not s):
            words = new[i * LINE_WORDS : (i + 1) * LINE_WORDS]
            self.changed.update(w for w, s in zip(words, self.encode_whole(words)[1], strict=True) if not s)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        if not self.by_word:
            return self.encode_whole(texts)
        whole = [i for i, t in enumerate(texts) if not t or t[0] == " " or "  " in t or SPACE in t]
        words = [t.split(" ") for t in texts]
        for i in whole:
            words[i] = []
        if len(self.known) > self.cache_size:
            self._forget()
        new = list(set().union(*words) - self.known.keys())
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        restored = [self.changed.isdisjoint(w) for w in words] if self.changed else [True] * len(texts)
        for i, ids, same_text in zip(whole, *self.encode_whole([texts[i] for i in whole]), strict=True):
            out[i], restored[i] = ids, same_text
        return out, restored


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> BulkEncoder:
    return BulkEncoder(model)


def encode_texts(df: DataFrame, id_column: str, text_column: str, model_path: str) -> DataFrame:
    """Per row: its id, ``token_ids``, ``n_tokens`` and ``restored``: decoding the ids gives the text back.

    Null texts count as empty and have no tokens. ``restored`` is false where the
    model's normaliser changes the text. The model file is read once, where this
    is called. Repeated rows and null ids are encoded like any others.
    """
    with open(model_path, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for block in text_blocks(batch.column(1), BATCH_BYTES):
                ids = batch.column(0).slice(block.first, block.last - block.first)
                raw = block.data.tobytes()
                texts = [raw[a:b].decode("utf-8") for a, b in zip(block.offsets, block.offsets[1:], strict=False)]
                tokens, same = encoder.encode(texts)
                lengths = np.array([len(t) // 4 for t in tokens], dtype=np.int32)
                flat = np.frombuffer(b"".join(tokens), dtype=np.int32)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [ids, lists, pa.array(lengths), pa.array(same)], names=[id_column, "token_ids", "n_tokens", "restored"]
                )

    kind = df.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, token_ids array<int>, n_tokens int, restored boolean"
    return df.select(F.col(id_column), F.col(text_column)).mapInArrow(encode, schema)


def decode_tokens(df: DataFrame, id_column: str, tokens_column: str, model_path: str) -> DataFrame:
    """Per row: its id and the ``text`` of its token ids; null for null."""
    with open(model_path, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _encoder(model.value).tokenizer
        for batch in batches:
            rows = batch.column(1).to_pylist()
            texts = tokenizer.decode_batch([r or [] for r in rows], skip_special_tokens=False)
            out = pa.array([None if r is None else t for r, t in zip(rows, texts, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), out], names=[id_column, "text"])

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(F.col(id_column), F.col(tokens_column)).mapInArrow(decode, f"`{id_column}` {kind}, text string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(corpus_table(spark, tables_dir, "documents"), "doc_id", "text", default_model())
