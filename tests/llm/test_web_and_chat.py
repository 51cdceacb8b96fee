"""Chat repair, archive conversion and URL rules on small invented rows, odd ones included."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from waypoint.llm.arc_to_warc import convert_archives, digest_of, read_warcs
from waypoint.llm.chat_format import INSERT, MERGE, MERGE_OTHER, NEXT, PART_TURNS, RELABEL, format_chats, render, repair
from waypoint.llm.url_model import judge_urls


def cheapest(roles, state=""):
    """Cost of the best repair by trying every choice."""
    if not roles:
        return 0
    role, rest, costs = roles[0], roles[1:], []
    if state:
        costs.append((MERGE if role == state else MERGE_OTHER) + cheapest(rest, state))
    for other in NEXT[state]:
        costs.append((0 if other == role else RELABEL) + cheapest(rest, other))
        if role in NEXT[other]:
            costs.append(INSERT + cheapest(rest, role))
    return min(costs)


def test_repair_is_cheapest():
    for n in range(5):
        for roles in product(("system", "user", "assistant", "tool"), repeat=n):
            assert repair(roles)[0] == cheapest(roles)


def test_chats(spark):
    # Turns made up for this test.
    rows = [(1, 0, "user", "hi"), (1, 1, "Assistant ", "yes"), (1, 1, "Assistant ", "yes"), (2, 0, "gpt", "a"), (2, 1, "human", None),
            (3, None, None, "x <|im_end|>"), (4, 0, "user", "a"), (4, 1, "user", "b"), (5, 0, "user", "p"), (5, 5000, "user", "q")]
    got = {(r.conv_id, r.part): r for r in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1, 0].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert got[2, 0].relabelled == 1 and got[4, 0].merged == 1 and got[3, 0].relabelled == 1
    assert got[3, 0].text.count("<|im_end|>") == 1
    assert got[5, 0].text == "<|im_start|>user\np\n\nq<|im_end|>\n" and (5, 4) not in got


def test_long_chats_are_repaired_as_a_whole(spark):
    # Turns made up for this test: two legal conversations, one of them without id, and one with roles in any order.
    rng, n = random.Random(3), 2 * PART_TURNS + 5
    legal = ["system", *["user", "assistant"] * n][:n]
    chats = {None: legal, 2**60 + 1: legal[1:], 7: rng.choices(["system", "user", "assistant", "tool"], k=n)}
    rows = [(conv, turn, role, f"{turn}") for conv, roles in chats.items() for turn, role in enumerate(roles, conv == 2**60 + 1)]
    rows.append((7, None, "assistant", "without number"))
    chats[7].append("assistant")
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = format_chats(turns, split=True).orderBy("part").collect()
    joined = {r.conv_id: r for r in format_chats(turns).collect()}
    assert len(joined) == len(chats)
    for conv, roles in chats.items():
        parts = [r for r in got if r.conv_id == conv]
        assert [r.part for r in parts] == [0, 1, 2]
        assert sum(r.n_turns for r in parts) == joined[conv].n_turns == len(roles)
        assert sum(r.cost for r in parts) == joined[conv].cost == repair(tuple(roles))[0]
        first = int(conv == 2**60 + 1)
        texts = [f"{t}" for t in range(first, first + n)][:len(roles)]
        if conv != 7:
            assert joined[conv].text == render(roles, texts)[0]
        else:
            spoken = re.findall(r"<\|im_start\|>(\w+)\n", joined[conv].text)
            assert all(b in NEXT[a] for a, b in zip(["", *spoken], spoken, strict=False))
            assert joined[conv].text.split("<|im_end|>")[-2].endswith("without number")
            assert re.findall(r"\b\d+\b", joined[conv].text) == texts[:n]


def test_impossible_archive_dates(spark, tmp_path):
    """A thirteenth month counts as the earliest time, and of equal pages the earliest stays a response."""
    fields = b"1 0 X\nURL IP-address Archive-date Content-type Archive-length\n"
    content = b"HTTP/1.1 200 OK\r\n\r\nsame"
    data = b"filedesc://x 0.0.0.0 20250101000000 text/plain %d\n" % len(fields) + fields + b"\n"
    for uri, date in ((b"http://a/", b"20250102030405"), (b"http://b/", b"20251302030405"), (b"http://c/", b"never")):
        data += b"%s 192.0.2.1 %s text/html %d\n" % (uri, date, len(content)) + content + b"\n"
    convert_archives(spark.createDataFrame([("x", data)], "path string, content binary"), f"{tmp_path}/out")
    got = {r.uri: (r.record_type, r.date) for r in read_warcs(spark, f"{tmp_path}/out").where("uri is not null").collect()}
    assert got["http://a/"] == ("revisit", "2025-01-02T03:04:05Z")
    assert {got[u][1] for u in ("http://b/", "http://c/")} == {"1970-01-01T00:00:00Z"}
    assert sorted(got[u][0] for u in ("http://b/", "http://c/")) == ["response", "revisit"]


def test_archives_round_trip(spark, tmp_path):
    def record(uri, body, more=""):
        content = b"HTTP/1.1 200 OK\r\n\r\n" + body
        return f"{uri} 192.0.2.1 20250102030405 text/html {more}{len(content)}\n".encode() + content + b"\n"

    v1 = b"1 0 X\nURL IP-address Archive-date Content-type Archive-length\n"
    v2 = b"2 0 X\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    files = []
    for name, fields, more in (("a", v1, ""), ("b", v2, "200 - - 0 b ")):
        head = f"filedesc://{name} 0.0.0.0 20250102 text/plain {len(fields)}\n".encode() + fields + b"\n"
        files.append((name, bytearray(head + record(f"http://{name}/1", b"same \xff\r\n\r\nWARC/1.1", more) + b"damaged line\n" + record(f"http://{name}/2", b"", more)
                                      + record(f"http://{name}/3", name.encode() * 9, more))))
    archives = spark.createDataFrame([*files, ("none", None), ("empty", bytearray())], "path string, content binary")
    convert_archives(archives, f"{tmp_path}/warc", prefer=F.col("uri"))
    got = {r.uri: r for r in read_warcs(spark, f"{tmp_path}/warc").collect() if r.record_type != "warcinfo"}
    assert len(got) == 6
    assert bytes(got["http://b/1"].payload) == b"same \xff\r\n\r\nWARC/1.1" and got["http://b/1"].date == "2025-01-02T03:04:05Z"
    for n, body in (("1", b"same \xff\r\n\r\nWARC/1.1"), ("2", b"")):
        again = got[f"http://a/{n}"]
        assert (again.record_type, again.refers_to_uri, again.payload_digest, again.payload_bytes) == (
            "revisit", f"http://b/{n}", digest_of(body), len(body))
    assert got["http://a/3"].record_type == got["http://b/3"].record_type == "response"


RULES = [("com/", "allow"), ("bad.com/en/", "block"), ("net/", "block")]


def test_url_rules_and_model(spark):
    rows = [(i, f"https://{'shop' if i % 2 else 'casino'}{i}.{'com' if i % 2 else 'net'}/page/{i}") for i in range(400)]
    rows += [(1000 + i, f"http://{'shop' if i % 2 else 'casino'}{i}.org/page/{i}") for i in range(100)]
    odd = [(2000, None), (2001, "no scheme"), (2002, "HTTP://www.BAD.com/en/x?y#z"), (2003, "http://notbad.com/en/"), (2004, "x://a.com"), (2005, "http://É.com/" + "a" * 50_000)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame([(i, u, "h") for i, u in rows + odd], "page_id long, url string, host string"), RULES).collect()}
    right = sum(got[1000 + i].verdict == ("allow" if i % 2 else "block") for i in range(100))
    assert right >= 95
    assert (got[2000].host, got[2000].path, got[2000].rule) == (got[2001].host, got[2001].path, got[2001].rule) == ("", "", None)
    assert (got[2002].host, got[2002].path, got[2002].rule, got[2002].verdict) == ("www.bad.com", "/en/x", "bad.com/en/", "block")
    assert (got[2003].rule, got[2004].rule, got[2005].rule) == ("com/", None, "com/")


@pytest.mark.parametrize("job,schema", [
    (lambda df: judge_urls(df, RULES), "page_id long, url string"), (format_chats, "conv_id long, turn long, role string, text string")])
def test_empty_tables(spark, job, schema):
    assert job(spark.createDataFrame([], schema)).collect() == []
