"""Quality rules, chat formatting and source mixing against brute force and round trips."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clinicforge.llm.chat import conversation_events, digest, escape, fold_events, read_learned, read_turns, render, unescape
from clinicforge.llm.mixing import MOST_SLOTS, cycle_size, cycle_slots, mix_sources, slot_shares, tempered_weights
from clinicforge.llm.quality_rules import adaptive_thresholds, apply_quality_rules, text_measures

SPACE = " \t\n\x0b\x0c\r"


def measures(text):
    words = [w for w in re.split(f"[{SPACE}]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_by_brute_force(spark, sf001):
    odd = [None, "", " \n\t ", "a b c d e", "a b c d e f a b c d e", "x " * 50, "é b c #|\n\nq\n q\nq", "z" * 5000,
           "1 2 3 4 5\n1 2 3 4 5\n1 2 3 4 5", "a a a a a a"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "source")
    docs = docs.union(spark.createDataFrame([(10_000 + i, t, None, None) for i, t in enumerate(odd)], docs.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = apply_quality_rules(text_measures(docs.withColumn("n_words", F.lit("clash"))))
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)
    assert apply_quality_rules(text_measures(docs.limit(0))).count() == 0


def test_a_text_is_judged_by_its_group(spark):
    # Made-up texts: one source uses signs everywhere, the other never does.
    plain, signs = "these are ordinary words of some length here today {} again", "a| b| c| d| e| f| g| h| i| j| k{}"
    rows = [(i, plain.format(i), "en", "prose") for i in range(200)] + [(i + 200, signs.format(i), "en", "tables") for i in range(200)]
    rows += [(900, signs.format("x"), "en", "prose")]
    kept = {r.doc_id: r.kept for r in apply_quality_rules(text_measures(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).collect()}
    assert not kept.pop(900) and all(kept.values())


def test_repeated_passages_are_judged_by_what_is_usual(spark):
    # Made-up texts: nobody in "prose" repeats a passage, everybody in "songs" does, for 18 of 100 words.
    def text(i, repeats):
        words = [f"w{i}x{k}" for k in range(100 - 9 * repeats)]
        return " ".join(words + words[:9] * repeats)

    rows = [(i, text(i, 0), "en", "prose") for i in range(150)] + [(i + 200, text(i, 1), "en", "songs") for i in range(150)]
    measured = text_measures(spark.createDataFrame([*rows, (900, text(900, 1), "en", "prose")], "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id: r.kept for r in apply_quality_rules(measured).collect()}
    assert not kept.pop(900) and all(kept.values())


def test_bounds_follow_exact_quantiles(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("source", F.lit("any"))
    measured = text_measures(docs).where("n_words > 0")
    bounds = {(r.lang, r.source): r for r in adaptive_thresholds(measured).collect()}
    lengths = defaultdict(list)
    for r in measured.collect():
        lengths[r.lang, r.source].append(r.word_chars / r.n_words)
    large = {g: sorted(v) for g, v in lengths.items() if len(v) >= 100}
    assert large and bounds.keys() == lengths.keys()
    for group, values in large.items():
        q1, q3 = (values[math.ceil(q * len(values)) - 1] for q in (0.25, 0.75))
        reach = 4 * max(q3 - q1, 0.5)
        assert abs(bounds[group].low_word_length - (q1 - reach)) < 0.1 * q3 and abs(bounds[group].high_word_length - (q3 + reach)) < 0.1 * q3


def test_events_fold_to_final_messages(spark):
    # Made-up chat log.
    events = [("c", 1, 1, "message", "user", "hi"), ("c", 2, 2, "message", "assistant", "He"), ("c", 2, 3, "delta", None, "llo"),
              ("c", 1, 4, "edit", "user", "hi!"), ("c", 2, 5, "regenerate", "assistant", None), ("c", 2, 6, "delta", None, "Hey"),
              ("c", 2, 7, "delta", None, None), ("d", 9, 1, "delta", None, "x")]
    rows = spark.createDataFrame(events, "conv_id string, message long, seq long, kind string, role string, text string")
    got = sorted((r.conv_id, r.position, r.role, r.text) for r in fold_events(rows).collect())
    assert got == [("c", 1, "user", "hi!"), ("c", 2, "assistant", "Hey"), ("d", 1, "", "x")]


def test_rendering_reads_back(spark):
    # Made-up turns that try to break out of the template.
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", r"<\|end|>", r"a\\<\\\|x|>", "", None, "﻿é🙂", "\n", "|>|>", "<s><\\s>"]
    rows = [(c, i, ("assistant", "user", None, "a|>\nb")[(i + c) % 4], t) for c in range(4) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = render(fold_events(conversation_events(table)))
    back = {r.conv_id: r for r in done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                              read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    sums = {r.conv_id: r for r in digest(done).collect()}
    for c in range(4):
        turns = [(r or "", t or "") for _, _, r, t in sorted((x for x in rows if x[0] == c), key=lambda x: x[1])]
        assert [tuple(t) for t in back[c].turns] == turns
        learned = [t for r, t in turns if r == "assistant"]
        assert back[c].learned == learned
        assert back[c].formatted.count("<|end|>") == len(turns) and "</s>" not in back[c].formatted
        assert sums[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert sums[c].loss_sha256 == hashlib.sha256("".join(learned).encode()).hexdigest()
        assert (sums[c].n_turns, sums[c].loss_chars) == (len(turns), len("".join(learned)))
    assert digest(render(fold_events(conversation_events(table.limit(0))))).count() == 0
    pairs = spark.createDataFrame([(t or "",) for t in texts], "t string").select("t", unescape(escape(F.col("t"))).alias("u"))
    assert all(r.t == r.u for r in pairs.collect())


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1}, {"a": 5, "b": 3, "c": 1.7, None: 0.01}, {"a": 1}, {str(i): i + 1 for i in range(23)}])
def test_no_source_is_a_block_off_its_share(weights):
    shares = slot_shares(weights, 200)
    slots = cycle_slots(shares)
    assert sorted(s for x in slots.values() for s in x) == list(range(sum(shares.values())))
    for source, own in slots.items():
        for now in range(201):
            assert abs(sum(s < now for s in own) - now * shares[source] / 200) < 1


def test_mixing_keeps_every_row(spark):
    rows = [(i % 700, "x", ("big", "big", "small", None)[i % 4], i) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_slot int").selectExpr("*", "7 AS hash", "8 AS _share", "9 AS place")
    weights = {"big": 0.5, "small": 0.25, None: 0.25}
    mixed = mix_sources(docs, weights, block_rows=4).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    assert {(r.hash, r._share, r.place) for r in mixed} == {(7, 8, 9)}
    seen = defaultdict(int)
    for n, r in enumerate(mixed[:600], 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - n * w) < 4 + 1 for s, w in weights.items())
    assert mix_sources(docs.limit(0), tempered_weights(docs.limit(0))).count() == 0
    with pytest.raises(Exception, match="no weight"):
        mix_sources(docs, {"big": 1.0}).collect()


def test_a_long_corpus_stays_at_the_true_weights(spark):
    weights = {"big": 0.5, **{f"s{i}": 0.5 / 19 for i in range(19)}}
    assert slot_shares(weights, 1000)["big"] == 500
    rows = [(i, "big" if i % 2 else f"s{i // 2 % 19}") for i in range(4180)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, block_rows=1).collect()
    assert len(mixed) == len(rows)
    seen = Counter()
    for n, r in enumerate(mixed[:4100], 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - n * w) < 2 for s, w in weights.items())


def test_slots_of_a_very_large_corpus_are_bounded():
    for rows in ({"a": 10**11, "b": 10}, {"a": 10**6, "b": 10**6}):
        slots, block_rows = cycle_size(rows, {"a": 1e-9, "b": 1.0})
        assert sum(rows.values()) / block_rows <= slots <= MOST_SLOTS
    assert cycle_size({"a": 160, "b": 16_000}, {"a": 1.0, "b": 1.0}) == (2001, 16)
