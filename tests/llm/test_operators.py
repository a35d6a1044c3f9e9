"""Each training-text operator against a plain version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from graphloom.llm.hot_keys import join_counted
from graphloom.llm import bpe_codec, exact_dedup, html_text, language_id, mixing, near_dedup, quality_rules, repeated_spans, token_counts, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, size string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _texts() -> list[str | None]:
    """Made-up texts: prose, exact and near copies, repeated passages, odd characters, empty and null ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 160))) for _ in range(40)]
    near = [re.sub(r"^\S+", f"word{i}", prose[0] + " " + prose[1]) for i in range(12)]
    passages = [f"{t[:50 + i]} {prose[3]} {t[-60:]}" for i, t in enumerate(prose[5:9])]
    odd = [None, "", " \t\n", "a", "A  b\x0bc", "A b c", "x" * 900, "ab" * 500, "Éa <|endoftext|> 한국 ½ Σς 👍🏽 don't", "#*$ " * 30]
    return prose + near + passages + [prose[2], prose[2].replace(" ", "\n ", 3), prose[4] + "\n" + prose[4]] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", "c", None)[i % 4], "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


def test_exact_copies(docs, texts):
    same: dict[str, list[int]] = {}
    for i, t in texts.items():
        same.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    got = {r["doc_id"]: tuple(r)[1:] for r in exact_dedup.find_copies(docs, capacity=4).collect()}
    assert got == {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for i in ids}
    kept = exact_dedup.drop_copies(docs.unionAll(docs.limit(5)))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(ids[0] for ids in same.values())


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_copies(docs, texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    lowest = {i: i for i in sets}
    for _ in sets:  # labels spread over links until nothing changes
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if all(lowest[lowest[a]] == lowest[a] for a in sets):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs, percent, size).collect()}
    assert got == {i: (len(sets[i]), lowest[i], lowest[i] == i) for i in sets}
    assert near_dedup.drop_near_duplicates(docs, percent, size).count() == sum(k for *_, k in got.values())


def test_copy_with_a_fifth_added_goes(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = spark.createDataFrame([(1, text), (2, text + " " + " ".join(f"more{i}" for i in range(44)))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.without_near_copies(spark, rows, "").collect()] == [1]


def _without_repeats(texts):
    """What remove_repeats should return of each text, found by comparing every string of 100 bytes."""
    seen, expected = set(), {}
    for i, t in texts.items():
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        left = bytes(c for c, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest())
    return expected


def test_repeated_passages(docs, texts):
    expected = _without_repeats(texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in repeated_spans.remove_repeats(docs).collect()} == expected
    assert sum(n for _, n, *_ in expected.values()) > 1000


def test_line_three_times_in_a_row(spark):
    # Made-up letters around a line of 50 to 53 bytes, line break included.
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    texts = {i: letters(rng.randint(0, 200)) + (letters(49 + i % 4) + "\n") * 3 + letters(rng.randint(0, 200)) for i in range(400)}
    expected = _without_repeats(texts)
    assert all(n >= 100 for _, n, *_ in expected.values())
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: tuple(r)[1:] for r in repeated_spans.remove_repeats(rows).collect()} == expected


def test_tokens(docs, texts):
    counter = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, f"{TOKENIZERS}/byte_bpe_50k.json").collect()}
    assert got == {i: len(counter.encode(t or "").ids) for i, t in texts.items()}
    library = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    both = bpe_codec.round_trip(docs, f"{TOKENIZERS}/word_bpe_49k.json").collect()
    for r in both:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == struct.pack(f"<{len(ids)}I", *ids) and r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_mix_reaches_targets(docs, spark):
    rows = mixing.mix_counts(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_counts(docs).collect()))
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2
        assert all(0 <= r["copies"] <= 3 for r in own)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_weights_like_sizes_take_every_document_once(docs):
    # With this factor, rounding puts a target just below its source's size.
    rows = mixing.mix_counts(docs, weights=lambda sources: sources.withColumn("weight", F.col("source_size") * 0.1)).collect()
    assert {r["copies"] for r in rows if r["size"]} == {1}


def test_water_filling(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("none", 0, 9.0), ("idle", 50, 0.0)],
                                    "source string, source_size long, weight double")
    shares = {r["source"]: r["target"] for r in mixing.water_fill(sources, 210, 3).collect()}
    assert shares == pytest.approx({"a": 30, "b": 120, "c": 60, "none": 0, "idle": 0})
    assert {r["source"]: r["target"] for r in mixing.water_fill(sources, 10 ** 6, 3).collect()} == {"a": 30, "b": 300, "c": 300, "none": 0, "idle": 0}


def _plain_mix(sized):
    """Copies of each document, from ``doc_id, source, size, place`` rows, one source after the other."""
    sources = sorted({r["source"] for r in sized}, key=lambda s: (s is None, (s or "").encode()))
    sizes = {s: sum(r["size"] for r in sized if r["source"] == s) for s in sources}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    targets, open_, left = dict.fromkeys(sources, 0.0), {s for s in sources if sizes[s]}, sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level >= 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] if s in full else weights[s] * level for s in open_}
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    copies = {}
    for s in sources:
        own = sorted((r for r in sized if r["source"] == s), key=lambda r: r["place"])
        rounds, missing = divmod(round(targets[s]), sizes[s]) if sizes[s] else (0, 0)
        copies |= {r["doc_id"]: rounds for r in own}
        again = []
        for r in own if missing else ():
            if r["size"] > missing:
                break
            again.append(r["doc_id"])
            missing -= r["size"]
        for _ in range(3):
            rest = [r for r in own if r["doc_id"] not in again and r["size"] and abs(missing - r["size"]) < abs(missing)]
            if rest:
                best = min(rest, key=lambda r: (abs(missing - r["size"]), r["place"]))
                again.append(best["doc_id"])
                missing -= best["size"]
        for i in again:
            copies[i] += 1
    return copies, targets


@pytest.mark.parametrize("few_rows", [0, 100_000])
def test_mix_of_many_small_sources(spark, monkeypatch, few_rows):
    # With 0, no plan is short enough to be sent to every task.
    monkeypatch.setattr(mixing, "join_counted", lambda *a: join_counted(*a, few_rows=few_rows))
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), f"source {rng.randint(0, 60) ** 2 // 60}" if i % 9 else None) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    copies, targets = _plain_mix(mixing._sized(docs, 17).collect())
    got = mixing.mix_counts(docs).collect()
    assert {r["doc_id"]: r["copies"] for r in got} == copies and len(targets) > 30
    assert all(r["target"] == pytest.approx(targets[r["source"]]) for r in got)


def test_quality(docs, texts):
    for r in quality_rules.quality_verdicts(docs).collect():
        words = [w for w in re.split("[\x20\x09-\x0d]+", texts[r["doc_id"]] or "") if w]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        lines = [x for x in (texts[r["doc_id"]] or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r["doc_id"]] or "")),
                                 len(lines) - len(set(lines)), len(inside))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(inside) > 30 * len(words)) and not (r["base_failed"] and r["kept"])


def _plain_verdicts(measured, least_group):
    """Which measured rows are kept, with quartiles from sorted lists of values rounded as sketches do."""
    shares = lambda r: {"symbol_share": r["n_symbols"] / max(r["word_chars"], 1), "shout_share": r["n_shouts"] / max(r["n_words"], 1),
                        "dup_line_share": r["n_dup_lines"] / max(r["n_words"], 1), "repeat_share": r["n_repeat_words"] / max(r["n_words"], 1),
                        "word_length": r["word_chars"] / max(r["n_words"], 1)}
    base = math.log1p(2 * quality_rules.ACCURACY)
    rounded = lambda v: math.exp((math.ceil(math.log(v) / base) - 0.5) * base) if v > 0 else 0.0
    good = [r for r in measured if r["n_words"] >= 20 and 100 * r["n_repeat_words"] <= 30 * r["n_words"]]
    kept = set()
    for r in good:
        for group in (("lang", "source"), ("lang",), ()):
            peers = [p for p in good if all(p[g] == r[g] for g in group)]
            if len(peers) >= least_group:
                break
        inside = True
        for name, value in shares(r).items():
            values = sorted(rounded(shares(p)[name]) for p in peers)
            low, high = values[math.ceil(0.25 * len(values)) - 1], values[math.ceil(0.75 * len(values)) - 1]
            spread = quality_rules.SPREADS * max(high - low, quality_rules.LEAST_SPREAD[name])
            inside &= value <= high + spread and (name != "word_length" or value >= low - spread)
        if inside:
            kept.add(r["doc_id"])
    return kept


def test_small_groups_go_by_their_language(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(25, 60)))
    junk = lambda: " ".join(rng.choice(["#$%", "wow!!!", "***", "ok!"]) + rng.choice("abcdefgh") for _ in range(40))
    # Made-up groups: large ones, and some of one to three documents, of which some are junk.
    rows = [(prose(), "en", "large") for _ in range(60)] + [(junk(), "en", "large")] + [(prose(), "fr", f"s{i % 9}") for i in range(20)]
    rows += [(junk(), "en", "one"), (prose(), "en", "two"), (junk(), "en", "two"), (junk(), "fr", "three"), (prose(), None, None), (junk(), None, None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    measured = quality_rules.measure(docs, "doc_id", "lang", "source")
    got = {r["doc_id"] for r in quality_rules.quality_verdicts(docs).collect() if r["kept"]}
    assert got == _plain_verdicts(measured.collect(), quality_rules.LEAST_GROUP)
    assert not any("#$%" in rows[i][0] for i in got) and len(got) > 70


def test_language(spark):
    # Made-up sentences in two languages.
    en, fr = "the cat and the dog sat on the mat", "le chat et le chien sont dans la maison"
    learnt = spark.createDataFrame([(en, "en"), (fr, "fr"), (None, "en"), (en, None)], "text string, lang string")
    rows = spark.createDataFrame([(1, "The dogs sat", "x", "y"), (2, "chiens dans une maison", "x", "y"), (3, None, "x", "y"), (4, "12 ½ ?!", "x", "y")],
                                 "doc_id long, text string, score string, _found string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(rows, language_id.fit_language_model(learnt)).collect()}
    assert got == {1: "en", 2: "fr", 3: "und", 4: "und"}
    assert language_id.identify_language(rows, language_id.fit_language_model(learnt)).columns == ["doc_id", "text", "_found", "lang_pred", "score"]
    nothing = language_id.fit_language_model(learnt.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_language(rows, nothing).collect()} == {"und"}


def _plain_language(text, learnt):
    """The language with the highest sum of log frequencies, from plain counts over all learnt texts."""
    letters = lambda t: re.findall(r"[^\W\d_]+", t.lower())
    grams = lambda w, k: {f"_{w}_"[i:i + k] for i in range(len(w) + 3 - k)}
    langs = sorted({lang for _, lang in learnt})
    counts = {lang: Counter(w for t, la in learnt if la == lang for w in letters(t)) for lang in langs}
    pieces = {(lang, k): Counter() for lang in langs for k in language_id.ORDERS}
    for (lang, k), found in pieces.items():
        for w, n in counts[lang].items():
            found.update(dict.fromkeys(grams(w, k), n))
    share = lambda found, item: math.log((found[item] or 0.5) / sum(found.values()))
    total = dict.fromkeys(langs, 0.0)
    for w in letters(text):
        if any(counts[lang][w] for lang in langs):
            scores = {lang: share(counts[lang], w) for lang in langs}
        else:
            k, known = next((k, known) for k in language_id.ORDERS if (known := [
                g for i in range(len(w) + 3 - k) if any(pieces[lang, k][g := f"_{w}_"[i:i + k]] for lang in langs)]))
            scores = {lang: sum(share(pieces[lang, k], g) for g in known) / len(known) for lang in langs}
        total = {lang: total[lang] + scores[lang] for lang in langs}
    best = max(langs, key=total.get)
    return best, 1 / sum(math.exp(total[lang] - total[best]) for lang in langs)


def test_language_equals_plain_counts(spark):
    rng = random.Random(12)
    # Made-up languages: each draws its syllables from a set of its own that overlaps with others.
    syllables = ["".join(p) for p in itertools.product("bdfgklmnprst", "aeiou")]
    own = {f"l{i}": rng.sample(syllables, 14) for i in range(6)}
    text = lambda lang: " ".join("".join(rng.choices(own[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(2, 12)))
    learnt = [(text(lang), lang) for lang in own for _ in range(30)]
    asked = [(i, text(rng.choice(list(own)))) for i in range(150)]
    model = language_id.fit_language_model(spark.createDataFrame(learnt, "text string, lang string"))
    for r in language_id.identify_language(spark.createDataFrame(asked, "doc_id long, text string"), model).collect():
        lang, score = _plain_language(r["text"], learnt)
        assert r["lang_pred"] == lang and r["score"] == pytest.approx(score, rel=1e-3)


def test_unlabelled_documents_stay(spark, docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in texts.items() if any(map(str.isalpha, t or ""))}


def test_url_lists_as_of_fetch_time(spark):
    changes = spark.createDataFrame([("bad.example", "ads", "add", "2026-01-10"), ("bad.example", "ads", "remove", "2026-02-10"),
                                     ("BAD.example.", "ads", "add", "2026-03-10"), (None, "ads", "add", "2026-01-01")],
                                    "domain string, category string, action string, at string").withColumn("changed_at", F.to_timestamp("at"))
    rows = [(1, "http://www.bad.example/x", "2026-01-09"), (2, "https://u@a.BAD.example:80/", "2026-01-10"), (3, "//bad.example", "2026-02-10"),
            (4, "http://bad.example?q", "2026-04-01"), (5, "http://notbad.example/", "2026-04-01"), (6, None, "2026-04-01"), (7, "http://bad.example", None)]
    captures = (spark.createDataFrame(rows, "page_id long, url string, t string")
                .withColumns({"fetched_at": F.to_timestamp("t"), "_entries": F.lit(1), "domain": F.lit("clash")}))
    got = {r["page_id"] for r in url_filter.filter_captures(captures, changes).where("blocked").collect()}
    assert got == {2, 4}


def test_html_layout():
    page = ("<title>t</title><h1>Head &amp; x</h1>a <b>bold</b>,x<p>one<p>two<br>three<div hidden>no</div><ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>"
            "<table><tr><th>Name<th>N<tr><td>long name<td>1</table><span style='display: none'>no</span>end<script>no</script>")
    assert html_text.visible_text(page) == ("Head & x\n\na bold,x\n\none\n\ntwo\nthree\n\n- a\n- b\n  3. x\n  4. y\n\n"
                                            "Name       N\nlong name  1\n\nend")
    assert html_text.visible_text("<div>" * 50_000 + "x") == "x" and html_text.visible_text(None) == ""


@pytest.mark.parametrize("content", ["<p>Text", "Text", "<div>Text</div></head>", "</head>Text", "<body>Text", "<head><title>T</title><p>Text"])
def test_content_ends_an_open_head(content):
    head = "<html><head>\n<meta charset=utf-8><title>T</title> <style>s</style><noscript><p>no</p></noscript><template><p>no</p>no</template>\n"
    assert html_text.visible_text(head + content) == "Text"


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (mixing.mix_counts, exact_dedup.find_copies, exact_dedup.drop_copies, near_dedup.near_duplicates, repeated_spans.remove_repeats,
                mixing.mixture_report, quality_rules.quality_verdicts, language_id.predict_languages):
        assert job(none).count() == 0
