"""Fingerprints, learned quality rules, the toxicity classifier and the WARC audit."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import tracemalloc

from pyspark.sql import functions as F

from heldout.llm import fingerprints, quality_rules, toxicity, warc_audit


def test_fingerprints_estimate_shingle_similarity(frame, odd, extra):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    base = [rng.choice(words) for _ in range(400)]
    rows = [(i, " ".join(base[:400 - 40 * i] + [rng.choice(words) for _ in range(40 * i)]), "en", "a") for i in range(11)]
    got = fingerprints.with_fingerprint(frame(rows), "text", "f")
    got = {r.doc_id: r.near for r in got.crossJoin(got.where("doc_id = 0").select(F.col("f").alias("g"))).withColumn(
        "near", fingerprints.likeness(F.col("f"), F.col("g"))).collect()}
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(396)} for i, t, *_ in rows}
    assert all(abs(got[i] - len(sets[i] & sets[0]) / len(sets[i] | sets[0])) < 0.12 for i in sets) and got[0] == 1
    for docs in (odd, extra):
        rows = {r.doc_id: r.f for r in fingerprints.with_next_document(fingerprints.with_fingerprint(docs, "text", "f"), ["text"]).collect()}
        assert rows[7] == rows[3] == rows[5] == "" and rows[9] == rows[11] and len(rows[12]) == 512
    assert fingerprints.with_next_document(frame([]), ["text"]).count() == 0


def test_next_document_follows_in_descending_order(frame):
    rows = [(i * 37 % 1009, f"text {i}", "en", "a") for i in range(500)]
    order = sorted(rows, reverse=True)
    got = {r.doc_id: r.next.text for r in fingerprints.with_next_document(frame(rows), ["text"]).collect()}
    assert got == {a[0]: b[1] for a, b in zip(order, order[1:] + order[:1])}


def test_quality_rules_find_the_threshold(frame, odd, extra):
    rng = random.Random(8)
    plain = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(60))
    rows = [(i, plain() + (" $$ ## %" * 4 if i % 4 == 0 else ""), "en", "a") for i in range(800)]
    stats = quality_rules.text_statistics(frame(rows))
    rules = quality_rules.learn_rules(stats.withColumn("quality", (F.col("doc_id") % 4 != 0).cast("int")))
    assert all(r.kept == (r.doc_id % 4 != 0) for r in stats.withColumn("kept", quality_rules.passes(rules)).collect())
    for docs in (odd, extra):
        got = {r.doc_id: (r.n_words, r.n_repeat_words, r.base_failed) for r in quality_rules.text_statistics(docs).collect()}
        assert got[7] == (0, 0, True) and got[13] == (30_000, 30_000, True)
    assert quality_rules.learn_rules(quality_rules.text_statistics(frame([])).withColumn("quality", F.lit(1))) == []


def test_toxicity_ignores_which_group_is_named(frame, odd, extra):
    # Made-up texts: insults decide the label, and one group is named more often in the toxic ones.
    rng = random.Random(6)
    words, rows, labels = [f"w{i}" for i in range(300)], [], []
    for i in range(1200):
        toxic = i % 4 == 0
        text = [rng.choice(words) for _ in range(30)] + ["muslims" if rng.random() < (0.8 if toxic else 0.1) else "christians"]
        text += [rng.choice(["idiot", "scum", "moron"])] * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text), "en", "a"))
        labels.append((i, int(toxic)))
    docs, labels = frame(rows), frame([]).sparkSession.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 900"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(900, 1200))
    neutral = {r.doc_id: r.score for r in toxicity.score_toxicity(frame([(1, "the muslims came", "en", "a"), (2, "the christians came", "en", "a")]), model).collect()}
    assert abs(neutral[1] - neutral[2]) < 0.1 and neutral[1] < 0.5
    for rows in (odd, extra):
        assert toxicity.without_toxic(rows, model).columns == rows.columns and toxicity.without_toxic(rows, model).count() == 12
    empty = toxicity.fit_toxicity(frame([]), labels.limit(0))
    assert toxicity.score_toxicity(odd, empty).where("score >= 0.5").count() == 0


def test_toxicity_training_leaves_most_features_in_the_tasks(frame):
    # Made-up texts of common words; one word tells the toxic ones.
    rng = random.Random(3)
    words = [f"common{i}" for i in range(2000)]
    texts = [" ".join(rng.sample(words, 1000) + ["scum"] * (i % 2)) for i in range(1500)]
    docs = frame([(i, text, "en", "a") for i, text in enumerate(texts)]).repartition(8)
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic")
    toxicity.fit_toxicity(docs.limit(20), labels)  # what the first run imports and sets up doesn't count
    tracemalloc.start()
    model = toxicity.fit_toxicity(docs, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.features) and peak < 8 << 20


def test_audit_finds_the_damaged_records(spark, scratch):
    rows = [(i, f"http://a/{i}", f"<p>{i}</p>\r\n\r\nWARC/1.1\r\n" + "é" * (i % 700)) for i in range(900)] + [(None, None, None), (5, "", "")]
    pages = warc_audit.page_records(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING").coalesce(2))
    warc_audit.write_warc(pages, scratch + "/a", 300)
    hurt = F.when(F.col("page_id").isin(7, 650), F.regexp_replace("record", "</p>", "<?p>")).otherwise(F.col("record"))
    warc_audit.write_warc(pages.withColumn("record", hurt), scratch + "/b", 300)
    a, b = (warc_audit.read_warc(spark, f"{scratch}/{x}") for x in "ab")
    assert a.count() == 902 and a.where("NOT intact").count() == 0
    assert warc_audit.audit_replicas(a, a).count() == 0
    assert sorted((r.record_id, r.damaged) for r in warc_audit.audit_replicas(a, b).collect()) == [("<urn:page:650>", "b"), ("<urn:page:7>", "b")]
    assert warc_audit.audit_replicas(a.limit(0), a.limit(0)).count() == 0


def test_warc_files_of_other_writers(spark, scratch):
    # Made-up records: both versions, digests in base 32 and hexadecimal, one gzip member each, some of them damaged.
    def record(n, version="1.0", body=b"<p>text</p>", digest=None):
        digest = digest or "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        head = f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{n}>\r\nWARC-Block-Digest: {digest}\r\nContent-Length: {len(body)}\r\n\r\n"
        return head.encode() + body + b"\r\n\r\n"

    sound = [record(0), record(1, "1.1", digest="md5:" + hashlib.md5(b"<p>text</p>").hexdigest()), record(2, digest="other:1"), record(3, body=b"")]
    longer = [*sound[:1], sound[1].replace(b"text", b"longer text"), *sound[2:]]
    packed = [gzip.compress(r) for r in sound]
    torn = [packed[0], packed[1][:40] + b"\xff" * 20 + packed[1][60:], *packed[2:]]
    for name, files in {"a": {"x": sound, "y": sound, "z": packed, "only": sound[:1]}, "b": {"x": sound, "y": longer, "z": torn}}.items():
        os.makedirs(f"{scratch}/other-{name}")
        for file, parts in files.items():
            with open(f"{scratch}/other-{name}/{file}.warc", "wb") as f:
                f.write(b"".join(parts))
    a, b = (warc_audit.read_warc(spark, f"{scratch}/other-{x}") for x in "ab")
    assert a.count() == 13 and a.where("NOT intact").count() == 0
    assert {(r.file, r.record_id) for r in b.where("NOT intact").collect()} >= {("y.warc", "<urn:1>")}
    assert {r.record_id for r in b.where("intact AND file = 'z.warc'").collect()} >= {"<urn:2>", "<urn:3>"}
    found = {(r.file, r.record_id, r.damaged) for r in warc_audit.audit_replicas(a, b).collect()}
    assert ("y.warc", "<urn:1>", "b") in found and ("only.warc", "<urn:0>", "b") in found
    assert any(file == "z.warc" for file, *_ in found) and not any(file == "x.warc" for file, *_ in found)
