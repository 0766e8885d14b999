"""Archive, pages, vectors and conversations, on small made-up rows with odd ones among them."""

import base64
import hashlib

import numpy as np

from tempora.llm.archive import read_archive, write_archive
from tempora.llm.chat import format_conversations, parse_conversations
from tempora.llm.pages import extract_pages
from tempora.llm.vectors import similar_vectors
from tempora.session import new_run_dir

PAGES = "page_id long, url string, html string"


def test_archive_round_trip(spark):
    rows = [(3, "http://a/3", "same"), (1, "http://a/1", "same"), (2, None, None), (4, "x\r\ny", ""), (5, "u", "é"),
            (5, "u", "é"), (None, "http://a", "same")]
    path = new_run_dir(spark, "archive-test")
    write_archive(spark.createDataFrame(rows, PAGES), path)
    got = read_archive(spark, path).collect()
    assert len(got) == len(rows) and spark.read.parquet(f"{path}/payloads").count() == 3
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got)
    assert kinds == [(0, "revisit", 1), (1, "response", None), (2, "response", None), (3, "revisit", 1),
                     (4, "revisit", 2), (5, "response", None), (5, "revisit", 5)]
    for r in got:
        payload = bytes(r.payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(r.record).startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode())
        assert bytes(r.record).endswith(payload if r.record_type == "response" else b"\r\n\r\n")


def test_pages_keep_the_article_alone(spark):
    page = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>'
        '<div class="cookie-notice">We use cookies</div><div class="post{n}"><h1>A &amp; B</h1><p>First <b>bold\n text<br>'
        '<p>Second{n}</p><form><p>Mail</p></form></div><div id="comments"><p>Nice!</p></div><footer>(c)</footer></body></html>'
    )
    rows = [(i, f"http://h/{i}", page.replace("{n}", str(i))) for i in range(3)]
    rows += [(7, None, None), (8, "http://h/8", ""), (9, "http://h/9", "plain text"), (10, "http://h/9", "<p>cut <a href='")]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"A & B\n\nFirst bold text\n\nSecond{i}" for i in range(3)} | {
        7: "", 8: "", 9: "plain text", 10: "cut <a href='"
    }


def test_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 24))
    x = np.repeat(centres, 5, axis=0) + 0.12 * draw.standard_normal((200, 24))
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, None, 0), (203, [0.0] * 24, 0), (204, rows[0][1], None),
             (205, [float("nan")] * 24, 0), (206, [None] * 24, 0), (207, [1.0], 0)]
    out = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    got = {r.vec_id: r for r in out}
    assert len(out) == len(rows)
    x = np.vstack([x, x[0], x[0]])
    label = np.append(np.arange(200) % 2, [0, 0])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(202)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(202, 208))


def test_conversations_read_back(spark):
    # Made-up turns full of markers, escapes, unknown roles and nulls.
    rows = [(1, 0, "user", "\\### user: </turn>\n ##\\# <\\/turn>"), (1, 1, "assistant", "####\\\\"), (2, 0, "assistant", None),
            (2, 1, "odd: role", "x"), (2, 2, None, ""), (None, None, "user", "a"), (3, 0, "user", "b"), (3, 0, "user", "b")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in parse_conversations(formatted).collect()}
    for conv, r in got.items():
        assert [tuple(t) for t in r.turns] == [(a or "", t or "") for c, _, a, t in rows if c == conv]
        assert sum(s.loss for s in r.segments) == sum(t.role == "assistant" for t in r.turns)
        assert r.formatted == "".join(s.text for s in r.segments)
    assert [got[c].valid_order for c in (1, 2, 3)] == [True, False, False]
