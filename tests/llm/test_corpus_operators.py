"""Each operator against a brute-force version, a round trip or held-out labels, and on odd rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from vulntrail.llm import byte_bpe, jobs, language_model, line_quality, mixing, near_copies, personal_data, severity, syncmers, text_rules, url_rules
from vulntrail.llm.tables import stored


def _labels(spark, tables, column):
    return {r.doc_id: r[column] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}


def test_quality_on_held_out_documents(spark, tables):
    labels = _labels(spark, tables, "quality")
    held = [(r.predicted, labels[r.doc_id]) for r in jobs.quality_scores(spark, tables).collect() if r.held_out and r.doc_id in labels]
    assert len(held) > 50 and np.mean([p == y for p, y in held]) > 0.95


def test_toxicity_of_labelled_documents(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    labels = _labels(spark, tables, "toxic")
    found = [(r.toxic, labels[r.doc_id]) for r in jobs.toxicity_grades(spark, tables).collect() if r.doc_id in labels and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert np.mean([p for p, y in found if y]) > 0.8 and np.mean([p for p, y in found if not y]) < 0.02


def test_line_marginals_equal_enumeration():
    field, rng = line_quality.LineField(), np.random.default_rng(1)
    field.pairs = rng.normal(size=(2, 2))
    odds = rng.normal(size=5)
    ahead, back = field._messages(odds, np.array([3, 2]))
    for start, size in ((0, 3), (3, 2)):
        weight = np.zeros((size, 2))
        for code in range(2**size):
            y = [(code >> i) & 1 for i in range(size)]
            w = np.exp(sum(odds[start + i] * y[i] for i in range(size)) + sum(field.pairs[a, b] for a, b in zip(y, y[1:])))
            weight[range(size), y] += w
        assert np.allclose(np.log(weight[:, 1] / weight[:, 0]), (ahead + back)[start : start + size])


def test_pattern_spans_equal_plain_patterns():
    draw = random.Random(3)
    for _ in range(5000):
        text = "".join(draw.choice("0123456789ab@@...--  +()%") for _ in range(40))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        found = personal_data.pattern_spans(text)
        assert [s[1:] for s in found if s.kind == "email"] == emails and [s[1:] for s in found if s.kind == "ip"] == ips


def test_redaction_joins_overlapping_spans():
    spans = [personal_data.Span("ip", 2, 6), personal_data.Span("card", 4, 8)]
    assert personal_data.redact("0123456789", spans) == "01[IP]89"


def test_mix_reaches_targets(spark, tables):
    rows = jobs.source_mix(spark, tables).toPandas()
    per_source = rows.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(per_source.taken - per_source.target) <= 0.05 * per_source.source_size).all()
    assert abs(per_source.target.sum() - 1.5 * per_source.source_size.sum()) < 1e-3
    assert (rows.taken <= 2 * rows["size"]).all()


def test_url_rules(spark):
    # URLs made up for the test.
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/en/12#a", "http://example.org/en/2", "ftp://x.com/de/", "http://xcom/de/", "x.com/de/", None, "a://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judged_urls(pages, url_rules.rule_table(spark)).collect()}
    assert got == {
        0: ("a.example.org", "example.org/es/", "block"), 1: ("example.org", "example.org/en/1", "block"), 2: ("example.org", "org/", "allow"),
        3: ("x.com", "com/de/", "block"), 4: ("xcom", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"), 7: ("", None, "allow"),
    }


def test_url_rules_equal_plain_rules(spark, tables, capsys):
    rules = [*url_rules.RULES, ("block", "org", "/"), ("block", "com", "/fr/a"), ("allow", "example.org", "/es/1"), ("allow", "example.org", "/es/1")]
    table = url_rules.rule_table(spark, rules)
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    judged = url_rules.judged_urls(pages, table)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    for r in pages.select("page_id", "url").collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [(len(h + p), len(h), v, h + p) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        best = max(fit, default=(0, 0, "allow", None))
        assert got[r.page_id] == (host, path, best[3], best[2])
    capsys.readouterr()
    judged.explain()
    joins = [line for line in capsys.readouterr().out.split("\n") if "Join [substring(wanted" in line]
    assert joins and all("digest" not in line for line in joins)


def test_few_stop_words_do_not_make_prose(spark):
    # Texts made up for the test: 300 different words, with two stop words or with every fifth one.
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join([*words, "the", "of"]), " ".join("the" if i % 5 == 0 else w for i, w in enumerate(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in text_rules.judged_texts(docs).collect()} == {0: False, 1: True}


def test_fuzzy_keys_meet_within_four_bits():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**64, 5000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b)).astype(np.uint64)
    assert all({*x[x >= 0]} & {*y[y >= 0]} for x, y in zip(near_copies.fuzzy_keys(a), near_copies.fuzzy_keys(b)))


def test_near_copy_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)  # so that groups are split
    rng = np.random.default_rng(2)
    prints = np.concatenate([rng.integers(0, 2**63, 200), 5 ^ (1 << rng.integers(0, 20, 60)) ^ (1 << rng.integers(0, 20, 60))])
    prints = np.unique(prints)
    nodes = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints)], "node bigint, fingerprint bigint")
    found = {r.node: r.component for r in near_copies.connected_components(near_copies.fingerprint_links(nodes)).collect()}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    label = np.arange(len(prints))
    while not np.array_equal(new := np.array([label[row].min() for row in near]), label):
        label = new
    assert [found.get(i, i) for i in range(len(prints))] == label.tolist()


def test_encoder_equals_library_and_decodes():
    with open(jobs.ranks_path(), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    encoder = byte_bpe.Encoder(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["", "a" * 5000, " \n\n x"] + ["".join(draw.choice("ab etaoin  \n\t'sdllév😀漢字123#$") for _ in range(40)) for _ in range(3000)]
    for text in texts:
        ids = encoder.encode(text)
        assert list(memoryview(ids).cast("I")) == library.encode_ordinary(text)
        decoder = byte_bpe.Decoder(encoder.tokens)
        parts = [decoder.push(ids[i : i + 4]) for i in range(0, len(ids), 4)] + [decoder.finish()]
        assert "".join(p.decode() for p in parts) == text


def test_fingerprints_of_edited_texts(spark, tables):
    rows = jobs.fingerprint_likeness(spark, tables).toPandas()
    assert rows.near_edited.mean() > 0.25 and rows.near_next.mean() < 0.01


def test_anchors_do_not_depend_on_context(spark):
    passage = " ".join(f"w{i * i % 97}" for i in range(60))
    df = spark.createDataFrame([(passage, f"before it {passage} after it")], "a string, b string")
    r = df.select(syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b")).first()
    assert {(x.position + 2, x.hash) for x in r.a} <= {(x.position, x.hash) for x in r.b}


def test_likeness_compares_all_anchors_in_order(spark):
    # Texts made up for the test: a short passage shared by long texts, moved passages, repeated lines.
    draw = random.Random(4)
    some = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    shared, left, right, line = some(12), some(900), some(900), some(9)
    texts = [(some(1500) + shared + some(1500), some(700) + shared + some(2000)), (left + right, right + left), (line * 40 + left, line * 25 + left), ([], []), (left, [])]
    df = spark.createDataFrame([(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(texts)], "i int, a string, b string")
    numbered = df.select("i", *(f(F.col(c)).alias(n + c) for c in "ab" for n, f in (("all_", syncmers.anchors), ("", syncmers.numbered_anchors))))
    for r in numbered.select("*", syncmers.likeness(F.col("a"), F.col("b")).alias("likeness")).collect():
        places = []
        for found in (r.all_a, r.all_b):
            seen = Counter()
            places.append({})
            for x in found:
                places[-1][x.hash, seen[x.hash]] = x.position
                seen[x.hash] += 1
        common = places[0].keys() & places[1].keys()
        first, second = (sorted(common, key=p.get) for p in places)
        before = dict(zip(second[1:], second))
        matched = bool(common) + sum(before.get(y) == x for x, y in zip(first, first[1:]))
        whole = len(places[0].keys() | places[1].keys())
        assert np.isclose(r.likeness, matched / whole if whole else 1) and (r.likeness > 0) == (r.i != 4)


def test_language_model_learns_the_ends_of_long_documents(spark):
    # Texts made up for the test: the order of words shows only after the first 1,500.
    draw = random.Random(6)
    names = [f"n{i}" for i in range(20)]
    rows = [(i, " ".join(draw.choices(names, k=1500) + names * 150)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    counts = language_model.word_counts(docs)
    model = language_model.fit_language_model(docs, counts)
    new = spark.createDataFrame([(0, " ".join(names * 20))], docs.schema)
    found = language_model.scored_documents(new, counts, *model).first()
    assert found.score - found.base_score > 0.5 * found.n_tokens


def test_language_model_does_not_depend_on_files(spark, tables, monkeypatch):
    monkeypatch.setattr(language_model, "PART_WORDS", 2_000)  # so that weights are averaged in several steps
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(600)
    scores = []
    for laid_out in (docs.coalesce(1), docs.repartition(6, "text")):
        laid_out = stored(laid_out, "laid_out")
        counts = language_model.word_counts(laid_out)
        model = language_model.fit_language_model(laid_out, counts)
        scores.append({r.doc_id: r.score for r in language_model.scored_documents(laid_out, counts, *model).collect()})
    assert scores[0].keys() == scores[1].keys() and np.allclose([scores[0][i] for i in scores[0]], [scores[1][i] for i in scores[0]], rtol=1e-4)


def test_training_reads_every_word_once(monkeypatch):
    words, counts = pa.array(["", "a", "b"]), np.array([5, 1615, 1615])
    classes = language_model.rare_classes(words)
    totals = np.stack([np.bincount(classes, w, language_model.RARE_CLASSES) for w in (counts, None)], axis=1).astype(np.int64)
    lexicon = language_model.Lexicon(words, counts, totals)
    training, read = language_model.Training(language_model.RecurrentModel(lexicon)), []
    window = training.model.window
    monkeypatch.setattr(training.model, "window", lambda codes, *more: read.extend(codes.ravel().tolist()) or window(codes, *more))
    documents = [np.array([1, 2] * n + [0], np.int16) for n in (700, 3, 1, 0, 911)]
    training.learn(documents, 0.01)
    assert Counter(read) == Counter(np.concatenate(documents).tolist())


def test_language_model_counts_and_gains(spark, tables):
    rows = jobs.document_likelihoods(spark, tables).toPandas()
    docs = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = dict(zip(rows.doc_id, rows.held_out))
    counts = Counter(w for i, ws in docs.items() if not held[i] for w in ws)
    whole = sum(counts.values()) + len(counts) + 1
    for r in rows.head(50).itertuples():
        assert r.n_known == sum(w in counts for w in docs[r.doc_id])
        assert np.isclose(r.base_score, sum(np.log10((counts[w] + 1) / whole) for w in docs[r.doc_id]))
    assert rows.score[rows.held_out].sum() > rows.base_score[rows.held_out].sum()


def test_text_rules_equal_plain_counts(spark, tables):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in jobs.rule_verdicts(spark, tables).collect():
        text, words = texts[r.doc_id], texts[r.doc_id].encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        want = (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows(spark, odd_docs, no_labels, empty):
    docs = odd_docs.filter("false") if empty else odd_docs
    rows = 0 if empty else 8
    text = F.col("text").cast("binary")
    assert docs.select(line_quality.quality_column(line_quality.fit_line_field(docs, no_labels))(text)).count() == rows
    assert len(docs.select(severity.severity_column(severity.fit_severity(docs, no_labels))(text)).collect()) == rows
    assert len(docs.select(personal_data.redacted_column(personal_data.fit_signatures(docs))("text")).collect()) == rows
    assert len(mixing.mixed(docs).collect()) == rows
    assert len(near_copies.near_copy_groups(docs).collect()) == rows
    assert len(text_rules.judged_texts(docs).collect()) == rows
    assert len(docs.select(byte_bpe.token_column(spark, jobs.ranks_path())("text")).collect()) == rows
    counts = language_model.word_counts(docs)
    model = language_model.fit_language_model(docs, counts)
    assert len(language_model.scored_documents(docs, counts, *model).collect()) == rows
    assert len(syncmers.spliced_with_next(docs.filter("doc_id is not null")).collect()) == (0 if empty else 7)


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_on_odd_rows(spark, odd_docs, no_labels, tmp_path, empty):
    no_labels.write.parquet(f"{tmp_path}/labels.parquet")
    clashing = "copies copy lang n_chars component fingerprint text_hash chosen row id node label features".split()
    docs = odd_docs.select("*", *(F.lit(1).cast("bigint").alias(c) for c in clashing))
    docs = docs.filter("false") if empty else docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == before.columns and (docs.count() > 0) != empty, name
    assert corpus_pipeline.encode_tokens(spark, docs, str(tmp_path)).count() == docs.count()


def test_near_copies_with_repeated_and_missing_ids(spark):
    # Texts made up for the test.
    words = lambda seed: " ".join(random.Random(seed).choices([f"w{i}" for i in range(5000)], k=300))
    rows = [(1, words(1)), (1, words(2)), (None, words(3)), (None, words(4)), (None, words(3)), (2, words(1)), (3, words(5)), (3, words(5))]
    kept = near_copies.without_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(((1, words(1)), (1, words(2)), (None, words(3)), (None, words(4)), (3, words(5))), key=str)


def test_quality_training_reads_whole_documents(spark):
    # Documents made up for the test: the bad ones turn bad after 600 good lines.
    good, bad = "The river was calm and the boats came home before dark.", "$$ BUY BUY BUY ## NOW NOW $$ ** !!"
    rows = [(i, "\n".join([good] * 600 + [good if i % 2 else bad] * 600), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    field = line_quality.fit_line_field(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = docs.select("quality", line_quality.quality_column(field)(F.col("text").cast("binary")).alias("score")).collect()
    assert all((r.score >= line_quality.ACCEPT) == r.quality for r in scored)


def test_pipeline_keeps_columns_and_clean_text(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, tables)
        assert docs.columns == before.columns
    assert corpus_pipeline.encode_tokens(spark, docs, tables).count() > 700
