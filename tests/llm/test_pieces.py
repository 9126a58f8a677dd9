"""A unigram model, written out here piece by piece, gives the ids of the model library. Pieces and texts are made up for the test."""

import random
import struct

import sentencepiece

from ballotlens.llm.pieces import BulkEncoder

UNIGRAM, NORMAL, UNKNOWN, CONTROL, BYTE = 1, 1, 2, 3, 6


def number(field, value):
    key = field << 3
    return (bytes([key]) if key < 128 else bytes([key & 127 | 128, key >> 7])) + bytes([value])


def block(field, data):
    size = bytes([len(data)]) if len(data) < 128 else bytes([len(data) & 127 | 128, len(data) >> 7])
    return bytes([field << 3 | 2]) + size + data


def unigram_model():
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{i:02X}>", 0.0, BYTE) for i in range(256)]
    words = ["▁", "▁the", "▁th", "he", "▁a", "ab", "abc", "bc", "▁<", "s>", "/s", "x4", "unk", *"abcdehkstunx0123456789<>/ABC"]
    pieces += [(word, -3.0 - 0.37 * i**0.9, NORMAL) for i, word in enumerate(words)]
    body = b"".join(block(1, block(1, p.encode()) + b"\x15" + struct.pack("<f", score) + number(3, kind)) for p, score, kind in pieces)
    return body + block(2, number(3, UNIGRAM) + number(35, 1)) + block(3, block(1, b"identity") + number(3, 1) + number(4, 0) + number(5, 1))


def test_unigram_ids_equal_those_of_the_model_library():
    model = unigram_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    texts = ["", "<s>", "</s> the <s>", "<unk>", "<0x41>", "a<0x0A>bc <0x4>", "the é abc", "日本", " the  abc "]
    texts += ["".join(rng.choices(["a", "b", "c", "the", " ", "<s>", "<0x41>", "</s>", "é", "<", "x4"], k=rng.randrange(12))) for _ in range(300)]
    encoder = BulkEncoder(model)
    ids, same = encoder.encode(texts)
    for text, found, restored in zip(texts, ids, same, strict=True):
        assert list(struct.unpack(f"<{len(found) // 4}i", found)) == library.encode(text), text
        assert restored, text
    assert encoder.tokenizer.decode([1, *library.encode("the abc"), 2], skip_special_tokens=False) == library.decode([1, *library.encode("the abc"), 2])
