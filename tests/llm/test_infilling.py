"""Texts with a moved middle against a plain version, and back."""

from __future__ import annotations

import hashlib
import re

from texts import ODD, documents, prose

from gridloom.llm.infilling import Pieces, rearrange_texts, rearranged, restore_texts, restored


def plain_version(id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return len(units), "plain", None, None, text
    if four % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    texts = [*ODD, "a <P> mark", "<<P", "P>", "<", "<S", "ab", *[prose(i, i) + " é<" for i in range(150)]]
    docs = documents(spark, texts).withColumnRenamed("lang", "form").withColumnRenamed("block", "n")
    arranged = rearrange_texts(docs)
    rows = {r.doc_id: r for r in arranged.collect()}
    assert len(rows) == len(texts) and {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for id, text in enumerate(texts):
        r = rows[id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.arranged) == plain_version(id, text or "")
        assert r.arranged_sha256 == hashlib.sha256(r.arranged.encode()).hexdigest()
    back = restore_texts(arranged.select("doc_id", "arranged", "form")).collect()
    assert {r.doc_id: r.restored for r in back} == {id: text or "" for id, text in enumerate(texts)}
    assert all(r.restored_sha256 == hashlib.sha256(r.restored.encode()).hexdigest() for r in back)


def test_pieces_share_their_text():
    text = b"one two three"
    pieces = Pieces.of(text).cut(4, 4, 8)
    assert [bytes(x) for x in pieces.views()] == [b"one ", b"", b"two ", b"three"] and pieces.text() == text
    for form in ("psm", "spm", "plain"):
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                assert restored(rearranged(text, form, a, b).text(), form).text() == text


def test_no_rows_and_no_ids(spark):
    docs = documents(spark, [prose(1, 30)] * 3)
    assert rearrange_texts(docs.limit(0)).count() == 0
    assert len({r.arranged for r in rearrange_texts(docs.selectExpr("cast(null as long) as doc_id", "text")).collect()}) == 1
