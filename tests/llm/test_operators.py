"""The text operators on small made-up tables: brute-force comparisons, round trips and odd rows."""

import base64
import hashlib
import io
import re
import time
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lotledger.llm import (
    decontamination,
    hashed_logistic,
    line_rules,
    mixing,
    quality_model,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
    url_filters,
    warc,
)
from lotledger.session import FREE_SHUFFLES

SCHEMA = "doc_id long, text string, source string, n_chars long, size string"
SHARED = "a passage of more than fifty bytes that several of the documents have in common "
TEXTS = [None, "", "   \n\t", "one", "Éa ß", SHARED * 3, "x " + SHARED + "y", SHARED, "z" + SHARED[:60], "word " * 3000,
         "The quick brown fox jumps over the lazy dog and runs into the deep dark forest."]


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs, empty and long texts, repeated rows, and a column named like one that an operator adds."""
    rows = [(i, t, [None, "a", "b"][i % 3], 0, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(df):
    return [(r.doc_id, (r.text or "").encode()) for r in df.collect()]


def jump(key, shards):
    at, ahead = -1, 0
    while ahead < shards:
        at, key = ahead, (key * 2862933555777941757 + 1) % 2**64
        ahead = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
    return at


def test_shards_follow_the_published_algorithm(spark):
    keys = spark.createDataFrame([(k,) for k in [*range(-300, 300), 2**63 - 1, -(2**63)]], "key long")
    for shards in (1, 2, 7, 40, 1000):
        for r in sharding.assign_shards(keys, "key", shards).collect():
            assert (r.shard, r.grown_shard) == (jump(r.key % 2**64, shards), jump(r.key % 2**64, shards + 1))


def test_slots_have_no_gaps(odd, empty):
    placed = sharding.number_slots(sharding.assign_shards(odd, "doc_id", 3), ["doc_id", "text"]).collect()
    slots = Counter((r.shard, r.slot) for r in placed)
    sizes = Counter(r.shard for r in placed)
    assert set(slots) == {(s, i) for s, n in sizes.items() for i in range(n)} and len(placed) == odd.count()
    assert sharding.assign_shards(empty, "doc_id", 3).count() == 0


def test_working_columns_spare_those_of_the_input(odd):
    named = odd.select("doc_id", "text", "source", *(F.lit(i).alias(c) for i, c in enumerate(("_part", "_base", "_END", "_place", "_source"))))
    for found in (mixing.plan_mix(named), number_all(named)):
        assert {tuple(r) for r in found.select("_part", "_base", "_END", "_place", "_source").collect()} == {(0, 1, 2, 3, 4)}
        assert found.count() == odd.count()


def number_all(rows):
    return sharding.number_slots(sharding.assign_shards(rows, "doc_id", 3), ["doc_id", "text"])


def test_mix_meets_its_targets(spark, odd, empty):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id * 7 % 90))").alias("text"),
                                   F.expr("case when id % 3 = 0 then 'hot' when id < 9 then null else concat('s', id % 5) end").alias("source"))
    for shards in (1, 5):
        rows = mixing.plan_mix(docs, shards=shards, block=16).collect()
        got, want = Counter(), {}
        for r in rows:
            assert r.size == len(r.text.split()) and r.taken == sum(s.to_word - s.from_word for s in r.slices) <= 2 * r.size
            got[r.source] += r.taken
            want[r.source] = r.target
        assert all(abs(got[s] - t) <= 8 for s, t in want.items())
        assert sum(want.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    mixed = mixing.mixed_texts(mixing.plan_mix(docs, block=16)).collect()
    assert all(len(r.text.split()) == r.slice.to_word - r.slice.from_word for r in mixed)
    assert mixing.plan_mix(odd).count() == odd.count() and mixing.plan_mix(empty).count() == 0
    assert {r.taken for r in mixing.plan_mix(odd.where("text = ''")).collect()} == {0}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "A few words, a FEW words; a few more".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint("A few  words, a FEW\nwords; a few more") == expected
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0
    assert simhash.text_fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)


@pytest.mark.parametrize(("max_bits", "key_segments"), [(4, 2), (4, 3), (1, 2), (0, 2)])
def test_linked_fingerprints_equal_all_close_pairs(spark, max_bits, key_segments):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 30)
    bits = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 5))) for c in centres for _ in range(20)} | {0, -1}
    found = simhash.linked_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits long"), max_bits, key_segments).collect()
    close = {(a, b) for a in bits for b in bits if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}
    assert len(found) == len(close) and {tuple(r) for r in found} == close


def test_groups_follow_links_to_the_smallest_id(spark):
    texts = [*TEXTS, *(f"{SHARED * 4}and then number {i}" for i in range(40))]
    docs = spark.createDataFrame([(500 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    marks = {r.doc_id: simhash.text_fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in marks}
    for a in marks:
        for b in marks:
            if (marks[a] ^ marks[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted([group[a], group[b]])
                group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()} == group
    assert len(set(group.values())) < len(group)


def test_one_document_of_each_group_stays(odd, empty):
    kept = Counter(r.doc_id for r in simhash.first_of_each_group(odd).collect())
    assert kept[0] == 1 and not kept[1] and not kept[2] and kept[3] == kept[6] == kept[None] == 1
    assert simhash.first_of_each_group(empty).count() == 0


@pytest.mark.parametrize("zones_per_task", [suffix_dedup.ZONES_PER_BUCKET, 2])
def test_repeats_equal_brute_force(spark, odd, empty, zones_per_task):
    pieces = [SHARED, "unlike anything before it, number ", "ééé", "ab" * 40, "\n"]
    rng = np.random.default_rng(5)
    made = [(100 + i, "".join(pieces[k] + str(rng.integers(9)) for k in rng.integers(0, 5, 12))) for i in range(40)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    rows = texts(docs)
    found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.without_repeats(docs, zones_per_task).collect())
    expected = Counter()
    for doc, text in rows:
        earlier = {t[i : i + 50] for d, t in rows if doc is not None and d is not None and d < doc for i in range(len(t) - 49)}
        gone = {j for i in range(len(text) - 49) if text[i : i + 50] in earlier for j in range(i, i + 50)}
        kept = bytes(b for j, b in enumerate(text) if j not in gone)
        expected[doc, len(text), len(gone), sum(j - 1 not in gone for j in gone), kept] += 1
    assert found == expected
    assert suffix_dedup.without_repeats(empty).count() == 0


def random_texts(spark, n, length, phrase=""):
    """Documents of random letters, made up for the test, around ``phrase``."""
    rng = np.random.default_rng(n)
    side = lambda: rng.integers(97, 123, length, dtype=np.uint8).tobytes().decode()
    return spark.createDataFrame([(i, side() + phrase + side()) for i in range(n)], "doc_id long, text string")


def test_short_phrases_are_not_compared(spark):
    """Phrases that cannot belong to a common string of 50 bytes leave nothing to compare; longer ones do."""
    for phrase, compared in (("As everyone KNOWS, IN BRIEF", False), ("As everyone KNOWS, IN BRIEF, AND SO ON AND ON", True)):
        lists = suffix_dedup._anchor_lists(random_texts(spark, 40, 80, phrase), 1)
        settled = lists.groupBy("bucket").applyInArrow(suffix_dedup._settle, "doc_id long, at array<int>, family long")
        assert settled.isEmpty() != compared


def test_finished_steps_leave_no_shuffle_files(spark):
    folders = [str(d) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    docs, setting = random_texts(spark, 40, 10_000), spark.conf.get(FREE_SHUFFLES)

    def shuffles():
        sizes = {}
        for f in (f for d in folders for f in Path(d).glob("*/shuffle_*.data")):
            with suppress(FileNotFoundError):
                sizes[f] = f.stat().st_size
        return sizes

    before = shuffles()
    suffix_dedup.without_repeats(docs)
    for _ in range(20):
        left = sum(size for f, size in shuffles().items() if f not in before)
        if left < 100_000:
            break
        time.sleep(0.2)
    assert left < 100_000 and spark.conf.get(FREE_SHUFFLES) == setting


def test_zones_are_repeated_after_their_smallest_document():
    shared = suffix_dedup._SharedZones()
    pieces = [([7, 7, 8], [3, 5, 9]), ([7, 8, 7], [3, 9, 4]), ([8, 7, 7, 7], [1, 2, 2, 3]), ([7], [3]), ([], []), ([7], [4])]
    found = [shared.repeated(np.array(z, dtype=np.uint64), np.array(d, dtype=np.int64)).tolist() for z, d in pieces]
    assert found == [[False, True, False], [False, False, True], [False, False, False, True], [True], [], [False]]


@pytest.mark.parametrize("length", [8, 10, 16, 23, 24, 50])
def test_equal_suffixes_equal_brute_force(length):
    rng = np.random.default_rng(length)
    for n in (0, 1, 30, 60):
        data = np.tile(rng.integers(97, 99, 60, dtype=np.uint8), n)
        data[rng.integers(0, 60 * max(n, 1), n)] = rng.integers(0, 256, n)
        starts, kind = np.arange(n) * 60 + rng.integers(0, 3), rng.integers(0, 3, n)
        classes = {}
        for i, start in enumerate(starts):
            classes.setdefault((kind[i], data[start : start + length].tobytes()), []).append(i)
        index, found = suffix_dedup.equal_suffixes(kind, starts, data, length)
        groups = [sorted(index[found == k].tolist()) for k in np.unique(found)]
        assert sorted(groups) == sorted(c for c in classes.values() if len(c) > 1)
        assert np.count_nonzero(np.diff(found)) == max(len(groups) - 1, 0)


def test_overlap_equals_brute_force(spark, odd, empty):
    items = spark.createDataFrame([(1, "quick BROWN fox, jumps over the lazy dog and runs into a"), (2, "one"), (3, None), (4, "..."),
                                   (5, SHARED), (5, SHARED), (None, "word word")], "item_id long, text string")

    def words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", text.lower())

    expected = Counter()
    for doc, text in texts(odd):
        own, hit, ids = words(text), set(), set()
        for item in items.collect():
            sought = words((item.text or "").encode())
            size = min(len(sought), 10)
            for window in {tuple(sought[i : i + size]) for i in range(len(sought) - size + 1)} if size else ():
                for i in range(len(own) - size + 1):
                    if tuple(own[i : i + size]) == window:
                        hit.update(range(i, i + size))
                        ids.update([str(item.item_id)] if item.item_id is not None else [])
        expected[doc, len(own), len(hit), tuple(sorted(ids))] += 1
    found = decontamination.benchmark_overlap(odd, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected
    assert decontamination.benchmark_overlap(empty, items).count() == 0
    assert decontamination.without_benchmark(odd, items.limit(0)).count() == odd.count()


def test_lines_are_judged_before_documents(spark, odd, empty):
    good = "This is a clean sentence about a subject, and it ends well.\n"
    docs = [(0, good * 1 + "Another sentence follows it here.\nHome | News | About | Contact\nAll rights reserved."),
            (1, "$$$ win %%% now ### win &&& *** cash $$$ fast %%% win ###\nGood text here."), (2, good * 5)]
    rows = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[0].kept and rows[0].clean_text == good + "Another sentence follows it here."
    assert not rows[1].kept and not rows[1].base_failed
    assert rows[2].base_failed and rows[2].n_dup_lines == 4 and rows[2].n_repeat_words == rows[2].n_words
    assert line_rules.clean_lines(odd).count() == odd.count() and line_rules.clean_lines(empty).count() == 0


def test_pages_of_boilerplate_are_rejected(spark):
    clean = "This is a clean sentence about a subject, and it ends well."
    notices = [f"Item{i} of part{i * 7} says{i} that{i} this{i} site{i} uses cookies." for i in range(50)]
    long_notice = " ".join(f"clause{i}" for i in range(300)) + " of the terms of use."
    docs = [(0, "\n".join([clean, *notices])), (1, f"{clean}\n{long_notice}"), (2, f"{clean}\n{notices[0]} All rights reserved by the author of this page.")]
    rows = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert not any(r.base_failed for r in rows.values()) and {r.clean_text for r in rows.values()} == {clean}
    assert [rows[i].kept for i in range(3)] == [False, False, True]


def test_archives_round_trip(spark, scratch):
    html = ["<p>ä</p>" * 50, "", None, "<p>other</p>", "<p>ä</p>" * 50, "x" * 200_000]
    pages = spark.createDataFrame([(i, f"http://h.example/{i}\n", h, 0) for i, h in enumerate(html * 3)], "page_id long, url string, html string, refers_to int")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages.drop("refers_to"), f"file://{scratch}/w")).collect()}
    last = {h or "": i for i, h in enumerate(html * 3)}
    for i, h in enumerate(html * 3):
        payload = (h or "").encode()
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and got[i].payload_bytes == len(payload)
        assert got[i].refers_to == (None if last[h or ""] == i else last[h or ""])
        assert got[i].payload == (payload if last[h or ""] == i else None)
    none = warc.write_archives(pages.limit(0), f"file://{scratch}/none")
    assert none.count() == 0 and warc.read_archives(none).count() == 0


def test_many_tasks_read_the_archives(spark, scratch):
    pages = spark.range(0, 400, 1, 8).selectExpr("id AS page_id", "'http://h.example/' AS url", "repeat(cast(id AS string), 50) AS html")
    files = warc.write_archives(pages, f"file://{scratch}/w")
    assert files.count() == 8
    readers = warc.read_archives(files).select("page_id", F.spark_partition_id().alias("task"))
    assert readers.count() == 400 and readers.select("task").distinct().count() > 1


def test_grams_are_extended_across_long_and_repeated_passages(spark):
    """Passages at the edges of texts, longer than a window, one word short of it, and of one repeated word."""
    item = " ".join(f"w{i}" for i in range(30))
    cut = item.split()
    docs = [" ".join(cut[5:25]), "x " + " ".join(cut[:10]), " ".join(cut[-9:]) + " x", " ".join(cut[3:12] + ["x"] + cut[12:22]), "go " * 12, "go " * 9]
    items = spark.createDataFrame([(1, item), (2, "go " * 11), (3, " ".join(cut[:6]))], "item_id long, text string")
    found = decontamination.benchmark_overlap(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), items).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == {0: (20, ["1"]), 1: (10, ["1", "3"]), 2: (0, []), 3: (10, ["1"]), 4: (12, ["2"]), 5: (0, [])}


def test_archive_holds_its_dictionary_and_separate_records():
    records = [warc.warc_record(i, f"http://h.example/{i}", b"<html>the same words in each page</html>" * 5 + str(i).encode(), None, "2024-01-01T00:00:00Z") for i in range(300)]
    dictionary = warc.build_dictionary(records)
    out = io.BytesIO()
    warc.write_archive(out, iter(records), dictionary)
    assert out.getvalue().startswith(b"\x5d\x2a\x4d\x18") and out.getvalue()[8 : 8 + len(dictionary)] == dictionary
    out.seek(0)
    assert [f["warc-record-id"] for f, _ in warc.read_archive(out)] == [f"<urn:page:{i}>" for i in range(300)]


def test_lists_apply_as_of_the_fetch(spark):
    changes = spark.createDataFrame([
        ("ads", "bad.example", "2024-01-10", True), ("ads", "bad.example", "2024-02-01", False), ("ads", "bad.example", "2024-03-01", True),
        ("ads", "ok.example/spam", "2024-01-01", True), ("ads", None, "2024-01-01", True), ("ads", "x.example", None, True),
    ], "list string, entry string, changed_on string, listed boolean").withColumn("changed_on", F.to_date("changed_on"))
    captures = [("https://www.Sub.bad.example:80/x", "2024-01-09", 0), ("https://sub.bad.example/x", "2024-01-10", 1), ("http://bad.example", "2024-02-01", 0),
                ("http://bad.example?q=1", "2024-03-05", 1), ("http://notbad.example/", "2024-01-15", 0), ("http://ok.example/spam/more", "2024-05-01", 1),
                ("http://ok.example/spammer", "2024-05-01", 0), (None, "2024-05-01", 0), ("http://bad.example", None, 0), ("http://bad.example?q=1", "2024-03-05", 1)]
    df = spark.createDataFrame(captures, "url string, day string, hits int").withColumn("fetched_on", F.to_date("day"))
    found = url_filters.filter_captures(df, changes).collect()
    assert len(found) == len(captures) and all(len(r.matches) == r.hits for r in found)
    assert not any(r.matches for r in url_filters.filter_captures(df, changes.limit(0)).collect())


SMALL = hashed_logistic.Settings(sample=500, slots=1 << 16)


def labelled(spark, marks, label):
    """Made-up prose, a third of it with one of ``marks`` in it."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = [f"word{rng.integers(200)}" for _ in range(30)]
        if i % 3 == 0:
            words[rng.integers(30)] = marks[i // 3 % len(marks)]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    df = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    return df.select("doc_id", "text"), df.select("doc_id", label)


def test_quality_is_learned(spark, odd, empty):
    docs, labels = labelled(spark, ["fine!!", "good!!"], "quality")
    scores = {r.doc_id: r.score for r in quality_model.quality_scores(docs, labels, F.col("doc_id") < 400, SMALL).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 3 == 0) for i in range(400, 600)]) > 0.97
    assert {r.score for r in quality_model.quality_scores(odd, labels.limit(0), settings=SMALL).collect()} == {0.5}
    assert quality_model.quality_scores(empty, labels, settings=SMALL).count() == 0


def test_disguised_words_are_restored_and_scored(spark, odd):
    docs, labels = labelled(spark, ["grumbleton", "snarkwort"], "toxic")
    disguised = ["a grumbl3t0n here", "g r u m b l e t o n", "grrrrumbleton", "$narkwort", "word1 word2 word3"]
    docs = docs.union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(disguised)], "doc_id long, text string"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels, settings=SMALL).collect()}
    assert min(scores[1000 + i] for i in range(4)) > 0.5 > scores[1004]
    assert toxicity.toxicity_scores(odd, labels.limit(0), settings=SMALL).count() == odd.count()


def test_every_label_is_learned_from(spark):
    docs, labels = labelled(spark, ["word1"], "toxic")
    place = {r.doc_id: i for i, r in enumerate(docs.orderBy(F.xxhash64("doc_id")).select("doc_id").collect())}
    # Made-up texts: the word that marks a document is another one after the first 200 in hash order.
    rows = [(i, f"plain{i % 7} " + ("" if i % 3 else "grumbleton" if place[i] < 200 else "snarkwort")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, "plain1 grumbleton"), (1001, "plain1 snarkwort"), (1002, "plain1")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels, settings=hashed_logistic.Settings(sample=200, slots=1 << 16)).collect()}
    assert min(scores[1000], scores[1001]) > 0.5 > scores[1002]


def toxic_scores(spark, marks, disguised):
    """The scores of ``disguised`` texts, made up for the test, once ``marks`` are learned; the last text is clean."""
    docs, labels = labelled(spark, marks, "toxic")
    docs = docs.union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(disguised)], "doc_id long, text string"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels, settings=SMALL).collect()}
    return [scores[1000 + i] for i in range(len(disguised))]


def test_disguised_words_of_any_length_are_restored(spark):
    spelled = " ".join("grumbleton" + "".join(f"word{i}" for i in range(40)))
    *toxic, clean = toxic_scores(spark, ["grumbleton", "snarkwort"], [f"word1 word2 {x}" for x in ("gr" + "u" * 5000 + "mbleton", "s" + "n" * 40 + "arkwort", spelled, "word3")])
    assert min(toxic) > 0.5 > clean


def test_words_are_found_within_spaced_letters(spark):
    texts = ["a g r u m b l e t o n", "y o u g r u m b l e t o n", "w o r d 1 s n a r k w o r t w o r d 2", " ".join("word7" * 90 + "snarkwort" + "word8" * 90), "w o r d 1 w o r d 2"]
    *toxic, clean = toxic_scores(spark, ["grumbleton", "snarkwort"], texts)
    assert min(toxic) > 0.5 > clean


def test_letters_are_one_word_however_far_apart(spark):
    texts = [f"word1 {gap.join('grumbleton')} word2" for gap in ("   ", " * ", " . ", " -- ", "\n\n")]
    *toxic, clean = toxic_scores(spark, ["grumbleton", "snarkwort"], [*texts, "w  .  o  r  d  1"])
    assert min(toxic) > 0.5 > clean


def test_signs_at_the_end_of_a_word_may_be_letters(spark):
    *toxic, clean = toxic_scores(spark, ["grass", "oasis"], ["gra$$", "gr@$$!", "0@$!$", "word1 word2!"])
    assert min(toxic) > 0.5 > clean


def test_shards_agree_on_the_mean_of_their_steps():
    size = hashed_logistic.BLOCK + 1
    z, n = np.zeros((2, 2, size))
    z[0, :2], n[0, :2], z[1, 1], n[1, 1], z[1, -1], n[1, -1] = (1, 2), (1, 3), 4, 5, -2, 0.5
    rows = [hashed_logistic._steps(a, b, b != 0) for a, b in zip(z, n)]
    assert [r.num_rows for r in rows] == [1, 2]
    found = {slot: own for b in hashed_logistic._mean_steps(iter(rows)) for slot, *own in zip(*(c.to_pylist() for c in b.columns))}
    assert found == {0: [1, 1], 1: [3, 4], size - 1: [-2, 0.5]}


def test_texts_stay_in_place_while_labels_are_learned(spark, monkeypatch):
    """Only features are stored and shuffled, so the room for learning does not depend on how many labels there are."""
    stored = []
    monkeypatch.setattr(hashed_logistic, "checkpoint_table", lambda df: stored.append(df.columns) or df.checkpoint())
    docs, labels = labelled(spark, ["fine!!", "good!!"], "quality")
    twice = docs.union(docs.where("doc_id < 300"))
    weights = hashed_logistic.fit(twice, labels.withColumnRenamed("quality", "label"), quality_model.word_features, SMALL)
    assert weights.any() and stored == [["doc_id", "label"], ["shard", "label", "slots"]]


def test_words_are_known_from_unlabelled_texts_too(spark):
    docs = spark.createDataFrame([(1, "word1 word1"), (2, "snarkwort")], "doc_id long, text string")
    features, _ = toxicity._fitted(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"), F.lit(True), SMALL)
    model = features.args[0]
    assert toxicity.split_words(b"word1snarkwort", model.words, model.chances) == [b"word1", b"snarkwort"]
