"""Operators on small tables with nulls, empty and long texts, repeats and clashing columns.

All secrets, addresses and numbers here are made up for the tests.
"""

import base64
import gzip
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontaminate, html, mixing, pii, quality, secrets, topk, warc

SECRET = "password=abcdefGH12345678"


def texts(spark, rows):
    return spark.createDataFrame([(i, t, 1.0, "x") for i, t in rows], "doc_id long, text string, score double, base string")


def test_secrets_in_nested_layers(spark):
    packed = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    layers = [
        SECRET, base64.b64encode(SECRET.encode()).decode(), packed, "".join(f"%{c:02X}" for c in SECRET.encode()),
        "".join(f"\\u{ord(c):04x}" for c in SECRET), base64.b64encode(packed.encode()).decode(),
    ]
    rows = [*enumerate("é " + x + " end" for x in layers), (None, None), (90, ""), (91, "word " * 50_000), (91, "token: short"), (92, "AKIA" + "A" * 14)]
    got = secrets.find_secrets(texts(spark, rows)).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.added]) for r in got if r.doc_id != 91}
    assert found[0] == ([("assign", 2, 2 + len(SECRET))], [])
    for i in range(1, 6):
        assert found[i] == ([], [("assign", 2, 2 + len(layers[i]))]), layers[i]
    assert found[None] == found[90] == ([], [])
    assert found[92] == ([("access", 0, 18)], [])
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(texts(spark, rows)).collect()}
    assert masked[0] == masked[2] == "é [ASSIGN] end" and masked[None] is None


def test_secrets_at_every_place():
    packed = base64.b64encode(SECRET.encode()).decode()
    inner = packed.replace("=", "%3D")
    text = f"{packed} and {packed}, {inner}; {inner}"
    base, added = secrets.scan(text)
    places = [0, len(packed) + 5, 2 * len(packed) + 7, 2 * len(packed) + len(inner) + 9]
    assert base == [] and [a for _, a, _ in sorted(added)] == places


@pytest.mark.parametrize("text", ["password: abcdefgh%2Dijklmnop", '"token": "\\u0061bcdefgh\\u0069jklmnop', "secret%20= abcdefgh%252Dijklmnop"])
def test_secrets_with_escapes_in_a_part(text):
    base, added = secrets.scan(f"100% é {text} end")
    assert base == [] and ("assign", 7 + text.startswith('"'), 7 + len(text)) in added


def test_secrets_in_base64_of_any_form(monkeypatch):
    monkeypatch.setattr(secrets, "UNPACKED", 1 << 14)
    encoded = lambda data: base64.b64encode(data).decode()
    wrapped = lambda data: base64.encodebytes(data).decode().strip()
    noise = random.Random(5).randbytes(40_000)
    long = b"".join(b"%d, " % i for i in range(30_000))
    runs = [encoded(f"{c} {SECRET}".encode()) for c in "\u00a0\u3000\ufeff\0"]
    runs += [encoded(SECRET.encode(code)) for code in ("utf-16", "utf-16-le", "utf-16-be")]
    runs += [encoded(gzip.compress(b"first ") + gzip.compress(SECRET[:12].encode()) + gzip.compress(SECRET[12:].encode()))]
    runs += [encoded(gzip.compress(long + SECRET.encode() + long)), wrapped(b"x " * 24 + SECRET.encode()), wrapped(gzip.compress(long[:900] + SECRET.encode()))]
    runs += [encoded(gzip.compress(long + encoded(gzip.compress(noise + SECRET.encode())).encode() + b" " + long))]
    runs += ["/data"[:n] + "/" + encoded(pack(SECRET.encode())) for n in range(1, 5) for pack in (bytes, gzip.compress)]
    for run in runs:
        assert secrets.scan(f"see {run} end") == ([], [("assign", 4, 4 + len(run))]), run[:90]
    listed = [encoded(b"nothing to see here"), encoded(SECRET.encode()), encoded(b"nothing at all here")]
    assert secrets.scan("\n".join(x.rstrip("=") for x in listed))[1] == [("assign", 27, 61)]


def test_personal_data_patterns_and_tagger(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choices(["some", "words", "of", "Text,", "here."], k=n))
    kinds = [lambda: f"ab{rng.randint(1, 99)}@mail.example.com", lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", lambda: f"10.{rng.randint(0, 255)}.0.{rng.randint(0, 255)}"]
    rows = [(i, f"{prose(8)} {rng.choice(kinds)()} {prose(8)}") for i in range(300)]
    rows += [(None, None), (900, ""), (901, "x" * 100_000 + "@"), (902, "4111 1111 1111 1111 and 4111 1111 1111 1112, 300.1.1.1")]
    got = {r.doc_id: r for r in pii.find_personal_data(texts(spark, rows)).collect()}
    assert all(len(got[i].base) == 1 for i in range(300))
    assert [tuple(s) for s in got[902].base] == [("card", 0, 19)]
    assert got[None].base == got[900].base == got[901].base == []
    codes, tags = pii.labelled_windows([t for _, t in rows[:200]])
    tagger = pii.Tagger().fit(codes, tags)
    found = pii.tagged_spans([t for _, t in rows[200:300]], tagger)
    same = sum(pii.base_spans(t)[0] in spans for (_, t), spans in zip(rows[200:300], found))
    assert same >= 80


def test_tagger_learns_from_rare_and_late_labels(spark):
    rows = [(i, "In 1999 there were 12 of them. " * 20) for i in range(300)]
    rows += [(300 + i, "Page 7 of 9. " * 60 + f"Write to ab{i}@mail.example.com today.") for i in range(6)]
    tagger = pii.train_tagger(texts(spark, rows))
    assert tagger and [s[0] for s in pii.tagged_spans(["Page 7 of 9. Write to cd42@mail.example.com today."], tagger)[0]] == ["email"]


def test_tagger_adds_spellings_that_patterns_miss(spark):
    rng = random.Random(6)
    name = lambda: "".join(rng.choices("abcdefghik", k=5))
    kinds = [
        lambda: f"{name()}{rng.randint(1, 99)}@{name()}.example.com", lambda: f"+49 30 {rng.randint(100, 999)} {rng.randint(1000, 9999)}",
        lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
    ]
    rows = [(i, f"In {rng.randint(1900, 2020)} some wrote {rng.choice(kinds)()} here, at page {i}.") for i in range(400)]
    other = ["mara(at)post(dot)example(dot)com", "10[.]20[.]30[.]44", "0049/30/555/1234"]
    rows += [(1000 + i, f"Some wrote {x} here, at page 9.") for i, x in enumerate(other)] + [(2000, "At 10 of 12, in 2020-01-10 and 1999, 4 of them met at the dot.")]
    got = {r.doc_id: [tuple(s) for s in r.added] for r in pii.find_personal_data(texts(spark, rows)).collect()}
    assert [got[1000 + i] for i in range(3)] == [[(kind, 11, 11 + len(x))] for kind, x in zip(["email", "ip", "phone"], other)]
    assert not any(got[i] for i in [*range(400), 2000])


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><a href=/>Site</a></header><nav>Menu</nav>
      <article><header><h1>Ne<b>ws</b></h1></header><p>First &amp; best,<br>so far.<p>Second.<script>var a = "</p>"</script>
      <div class="comments"><p>I disagree.</p></div></article><aside>More</aside><footer>Imprint</footer></body></html>"""
    rows = [(1, "u", page, 3), (None, None, None, 3), (2, "u", "", 3), (3, "u", "plain &lt; text", 3), (4, "u", "<p>" * 20_000, 3)]
    got = html.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    assert {r.page_id: r.text for r in got.collect()} == {1: "News First & best, so far. Second.", None: "", 2: "", 3: "plain < text", 4: ""}


def test_main_text_beside_article_elements():
    body = "<p>The council met on Monday, and it voted for the bridge.</p><p>Work starts in May, if the weather holds, they said.</p>"
    cards = "".join(f"<article><a href=/{i}>Other story {i}</a></article>" for i in range(4))
    want = "The council met on Monday, and it voted for the bridge. Work starts in May, if the weather holds, they said."
    assert html.main_text(f"<body><div>{body}</div>{cards}</body>") == want


@pytest.mark.parametrize("wrapper", ["has-sidebar", "post comments-open", "page-header related"])
def test_main_text_in_a_wrapper_with_a_marked_name(wrapper):
    page = f"""<body><div class="{wrapper}"><p>The council met on Monday, and it voted for the bridge.</p>
      <div class="comments"><p>I disagree, as ever.</p></div></div><div class="sidebar"><p>More, soon.</p></div></body>"""
    assert html.main_text(page) == "The council met on Monday, and it voted for the bridge."


ARTICLE = (
    "<h1>On tides</h1><p>{0}</p><p>{0}</p><h2>Why</h2><ul><li>Moon</li><li>Sun</li></ul><blockquote>Time and tide</blockquote>"
    "<pre>h = a cos t</pre><table><tr><th>Port</th><td>4 m</td></tr></table><p>{0}</p>"
).format("Water rises, then it falls; most coasts see this twice a day, and sailors plan for it.")


@pytest.mark.parametrize("holder", ["article", "main", "div", "div class='text'", "section"])
def test_main_text_keeps_all_blocks_of_the_article(holder):
    tag = holder.split()[0]
    page = (
        "<html><body><nav><a href=/>Home</a></nav><div class='promo'><p>Buy boats now, they are cheap.</p></div>"
        f"<{holder}>{ARTICLE}</{tag}><ul><li><a href=/a>More</a></li></ul><div class='comments'><p>Nice, thanks!</p></div></body></html>"
    )
    text = html.main_text(page)
    for part in ("On tides", "Why", "Moon Sun", "Time and tide", "h = a cos t", "Port 4 m"):
        assert part in text
    for part in ("Home", "boats", "More", "Nice"):
        assert part not in text


def test_overlapping_spans_of_many_secrets():
    rng = random.Random(5)
    for _ in range(200):
        reported, taken = secrets.Reported(), []
        for _ in range(30):
            a = rng.randrange(20)
            b = a + rng.randrange(1, 12)
            new = not any(s <= a and b <= e for s, e in taken)
            assert reported.add(a, b) == new
            if new:
                taken.append((a, b))


def test_lines_drawn_from_whole_long_texts():
    assert list(quality._drawn(5, 12, 300)) == list(range(5, 12))
    drawn = quality._drawn(100, 10_100, 300)
    assert 280 <= len(drawn) <= 300 and drawn.min() < 2_600 and drawn.max() > 7_600 and (np.diff(drawn) > 0).all()


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), rng.integers(-3, 4, 6).tolist()) for i in range(150)] + [(200 + i, [1, 2, 3, 0, 0, 1]) for i in range(40)]
    rows += [(300, [2**40] * 6), (301, [1, 2]), (5, rows[5][1])]
    odd = [(None, [1] * 6), (400, None), (401, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    plain = {i: np.array((v + [0] * 6)[:6], object) for i, v in rows}
    for k in (1, 5, 500):
        want = set()
        for q in (i for i in plain if i % 7 == 0):
            scored = sorted((-int(plain[q] @ v), i) for i, v in plain.items() if i != q)[:k]
            want |= {(q, n, i, -s) for n, (s, i) in enumerate(scored, 1)}
        assert set(map(tuple, topk.top_k(table.where("id % 7 = 0"), table, k).collect())) == want
    assert topk.top_k(table.where("false"), table.where("false"), 5).count() == 0


def test_decontamination_finds_edited_copies(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    items = [(i, " ".join(word() for _ in range(40))) for i in range(20)] + [(98, None), (99, "two words")]
    rows = [(1000 + i, " ".join(word() for _ in range(200))) for i in range(30)] + [(None, None), (2000, "")]
    for i, text in items[:20]:
        words = text.upper().split()
        for at in range(4, 40, 6):
            words[at] = word()
        rows.append((i, " ".join([*(word() for _ in range(30)), *words, word()])))
    got = decontaminate.contaminated(texts(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(20)}
    assert all(r.start_word == 30 and r.stop_word == 70 and r.score == pytest.approx(28 / 40) for r in got)


def test_decontamination_finds_edited_copies_beside_exact_ones(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    item = [word() for _ in range(40)]
    edited = [word() if i % 6 == 4 else w for i, w in enumerate(item)]
    rows = [(1, " ".join(item)), (2, " ".join(edited)), (3, " ".join(word() for _ in range(90)))]
    got = decontaminate.contaminated(texts(spark, rows), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in got} == {1: 1.0, 2: pytest.approx(28 / 40)}


def best_alignment(passage, item):
    """Plain Smith-Waterman score of two lists of words."""
    above, best = [0] * (len(item) + 1), 0
    for word in passage:
        row = [0]
        for j, other in enumerate(item):
            row.append(max(0, above[j] + (1 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best


def test_decontamination_equals_plain_alignment_of_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou")

    def edited(item, edits):
        item = list(item)
        for _ in range(edits):
            at = rng.randrange(len(item))
            item[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
        return item

    items = [[word() for _ in range(rng.choice([3, 4, 6, 15, 30]))] for _ in range(30)] + [["ab", "cd"], []]
    items.append([w for w in items[5] for _ in range(2)])
    rows = [[word() for _ in range(rng.randrange(60))] for _ in range(40)]
    rows += [rows[i] + edited(item, rng.randrange(len(item))) + rows[i + 1] for _ in range(2) for i, item in enumerate(items[:30])]
    rows += [[x for w in item for x in (w, "zz")][:-1] for item in items[:5]] + [*items]
    want = {
        (i, j): score / len(item) for i, row in enumerate(rows) for j, item in enumerate(items) if len(item) > 2
        for score in [best_alignment(row, item)] if score >= max(len(item) / 2, 3)
    }
    docs = texts(spark, [*((i, " ".join(row)) for i, row in enumerate(rows)), (None, None)])
    benchmark = spark.createDataFrame([*((j, " ".join(item)) for j, item in enumerate(items)), (None, None)], "item_id long, text string")
    got = decontaminate.contaminated(docs, benchmark).collect()
    assert len(got) == len(want) > 60 and {(r.doc_id, r.item_id): r.score for r in got} == pytest.approx(want)
    assert decontaminate.contaminated(docs.where("false"), benchmark).count() == decontaminate.contaminated(docs, benchmark.where("false")).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 90), rng.choice(["a", "a", "a", "b", "c", None]), 7) for i in range(400)] + [(None, "w w", "b", 7), (3, None, "d", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int").repartition(3).sortWithinPartitions("doc_id", "text").checkpoint()
    mix = mixing.mix_sources(docs, block=64)
    got = mix.documents.collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs, block=64).documents.collect()))
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) <= 2 * own[0].source_size
    mixed = mixing.mixed_documents(docs, block=64)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in got)
    assert mixing.mix_sources(docs.where("false")).documents.count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "x\r\n\r\ny" * 9000, 1), (2, "u", "same", 1), (3, "u", "same", 1), (3, None, "same", 1), (4, "u", None, 1), (5, "u", "", 1), (None, "ü", "é" * 70_000, 1), (None, "u", "same", 1)]
    folder = f"file://{tmp_path}/warc"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest int"), folder, segment=1001, per_file=50)
    got = warc.read_archives(spark, folder).select(warc.page_of(F.col("id")).alias("page"), "type", warc.page_of(F.col("refers_to")).alias("to"), "payload").collect()
    known = lambda rows: sorted(rows, key=repr)
    assert known((r.page, r.type, r.to, None if r.payload is None else bytes(r.payload).decode()) for r in got) == known([
        (1, "response", None, pages[0][2]), (2, "response", None, "same"), (3, "revisit", 2, None), (3, "revisit", 2, None),
        (4, "response", None, ""), (5, "revisit", 4, None), (None, "response", None, "é" * 70_000), (None, "revisit", 2, None),
    ])


def test_quality_on_held_out_documents(spark):
    rng = random.Random(5)
    good = lambda: "\n".join(" ".join(rng.choices(["the", "cat", "sat", "on", "Mats", "today"], k=9)) + "." for _ in range(rng.randint(1, 6)))
    bad = lambda: "\n".join(" ".join(w.upper() + "!!" for w in rng.choices(["buy", "now", "win"], k=9)) for _ in range(rng.randint(1, 6)))
    rows = [(i, good() if i % 2 else bad()) for i in range(400)]
    docs = texts(spark, [*rows, (None, None), (900, ""), (901, "\n" * 5000)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (900, None)], "doc_id long, quality int")
    got = quality.score_quality(docs, labels).withColumn("held_out", quality.held_out(F.col("doc_id"))).collect()
    assert len(got) == 403 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum((r.score >= quality.GOOD) == bool(r.doc_id % 2) for r in held) >= 0.95 * len(held) > 50
