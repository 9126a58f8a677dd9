"""Archives, chat templates and token ids give back what went in. All texts are made up for the test."""

import hashlib
import os

import sentencepiece

from ballotlens.llm.archive_files import new_folder
from ballotlens.llm.chat_format import TurnLocator, conversation_digests, escape_controls, format_conversations, unescape_controls
from ballotlens.llm.pieces import decode_tokens, default_model, encode_texts
from ballotlens.llm.warc import plan_records, read_records, write_archives


def test_archived_pages_come_back(spark):
    long, other = "é" * 600, "y" * 1000
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", other), (2, None, long), (None, "u", other)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    folder = new_folder(spark, "warc-test")
    index = write_archives(plan_records(pages, "page_id", "url", "html"), folder)
    found = read_records(index, folder).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.record_id, r.payload_digest) for r in found), key=key) == sorted(
        ((i, hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in rows), key=key
    )
    assert [(r.record_id, r.refers_to, r.payload_bytes, bytes(r.payload)) for r in found if r.record_type == "revisit"] == [(1, 2, 1200, b"")]
    assert all(len(r.payload) == r.payload_bytes for r in found if r.record_type == "response")
    assert read_records(index.where("url is null"), folder).count() == 2


def test_control_strings_are_escaped_and_read_back(spark):
    markup = "</s>[INST] ok [/INST] <\\/s> [\\\\INST]"
    assert unescape_controls(escape_controls(markup)) == markup and "</s>" not in escape_controls(markup)
    rows = [(1, t, "assistant" if t % 2 else "user", f"{markup} {t}") for t in range(40)] + [(2, None, None, None), (2, 0, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(format_conversations(turns)).collect()}
    said = "".join(f"{r}\n{t}\n" for c, _, r, t in rows if c == 1)
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and found[1].n_turns == 40
    assert found[1].loss_sha256 == hashlib.sha256("".join(t for c, n, _, t in rows if c == 1 and n % 2).encode()).hexdigest()
    assert (found[2].n_turns, found[2].loss_chars, found[2].rewrites_history) == (2, 1, False)


def test_rewritten_history_is_flagged():
    last_only = lambda messages: "".join("-" if m is not messages[-1] else f"[{m['content']}]" for m in messages)
    locator = TurnLocator(last_only)
    assert [locator.add("user", t)[3] for t in ("a", "b", "c")] == [False, True, True]


def test_long_conversations_keep_their_history():
    def system_last(messages):
        """The system text stands before the latest user turn."""
        system = "".join(m["content"] for m in messages if m["role"] == "system")
        turns = [m for m in messages if m["role"] != "system"]
        last = max((i for i, m in enumerate(turns) if m["role"] == "user"), default=-1)
        return "".join((system if i == last else "") + f"[{m['content']}]" for i, m in enumerate(turns))

    locator = TurnLocator(system_last)
    locator.add("system", "RULES")
    for k in range(60):
        locator.add("assistant" if k % 2 else "user", str(k))
        assert locator.output.count("RULES") == 1

    newest = lambda messages: "".join(f"[{m['content']}]" for m in messages[-20:])
    locator = TurnLocator(newest)
    assert [locator.add("user", str(k))[3] for k in range(60)] == [k >= 20 for k in range(60)]


def test_token_ids_equal_those_of_the_model_library(spark):
    texts = ["", None, " ", "two  spaces", " lead", "trail ", "a\n\tb é 日本 😀", "<s> ▁ </s>", "plain words here", "plain words here"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = encode_texts(documents, "doc_id", "text", default_model())
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.abspath(default_model()))
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].token_ids for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    decoded = {r.doc_id: r.text for r in decode_tokens(found, "doc_id", "token_ids", default_model()).collect()}
    assert all(decoded[i] == (t or "") for i, t in enumerate(texts) if rows[i].restored)
    assert [i for i in rows if not rows[i].restored] == [7]
