"""Each operator against a plain computation over small invented rows, odd ones included."""

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depotflow.llm import chat_format, decontamination, line_dedup, packing, page_text, sharding, similarity_join
from depotflow.llm import text_quality, token_counts, web_archive
from depotflow.llm.components import connected_components
from depotflow.llm.stored import stored

WORDS = [a + b + c for a in ("ba", "ke", "lu", "mo") for b in ("ri", "sta", "no", "Ée") for c in ("", "n", "tis", "dor")]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


def edited(text, places):
    words = text.split(" ")
    for i in places:
        words[i] = f"edit{i}"
    return " ".join(words)


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts: near copies at several distances, copies, NULL, empty and long ones; the
    extra columns bear names that the operators use themselves."""
    texts = [None, "", " \n\t ", "one", "one", "One two", prose(1, 30_000)]
    for group in range(4):
        base = prose(group + 10, 150)
        texts += [base, base.upper().lower(), base + " end"]
        texts += [edited(base, random.Random(k).sample(range(150), k % 9)) for k in range(20)]
    texts += [prose(100 + k, 40 + k) + "\n" + prose(7, 60) for k in range(8)]
    rows = [(i, text, "x", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, shard int, component long")


def rows_of(df):
    return [tuple(row) for row in df.collect()]


def groups(nodes, linked):
    """Smallest member of each node's group, by trying all pairs."""
    top = {node: node for node in nodes}

    def find(node):
        while top[node] != node:
            node = top[node]
        return node

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                top[high] = low
    return {node: find(node) for node in nodes}


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(50)] + [(5, 5), (3002, 3001), (3001, 3000)]
    found = dict(rows_of(connected_components(spark.createDataFrame(links, "a long, b long"))))
    assert found == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(50)} | {i: 3000 for i in (3000, 3001, 3002)}
    assert rows_of(connected_components(spark.createDataFrame([], "a long, b long"))) == []


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_are_linked_as_by_trying_all_pairs(documents, n, percent):
    sets = {}
    for doc_id, text, *_ in rows_of(documents):
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()
    expected = groups(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    assert len(set(expected.values())) < len(expected) - 20
    found = rows_of(similarity_join.link_documents(documents, n, percent))
    assert {d: (size, c) for d, size, c in found} == {d: (len(sets[d]), c) for d, c in expected.items()}
    kept = similarity_join.keep_one_of_each(documents, n, percent)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == set(expected.values())


def test_variants_of_one_text_are_not_compared_pair_by_pair(spark, monkeypatch):
    # as in a large collection, where what forty texts share is not frequent
    monkeypatch.setattr(similarity_join, "frequent_shingles", lambda *_: (np.zeros(0, np.uint64), np.zeros(0, np.uint64)))
    meeting, met = similarity_join.meeting, []

    def counted(firsts, percent):
        pairs = meeting(firsts, percent)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(similarity_join, "meeting", counted)
    base, rows = prose(1, 300).split(" "), []
    for k in range(40):
        places = random.Random(k).sample(range(300), 20)
        rows.append((k, " ".join(f"own{k}x{i}" if i in places else word for i, word in enumerate(base))))
    rows.append((40, rows[7][1] + " end"))
    found = similarity_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == {k: k for k in range(40)} | {40: 7}
    assert met[0] < 40


def test_documents_with_too_much_text_of_their_own_do_not_meet(spark):
    # of 148 shingles each, two similar documents have 141 in common
    rows = [(1, 0, 10, 148, 10), (1, 7, 11, 148, 11), (1, 8, 12, 148, 12)]
    firsts = spark.createDataFrame(rows, "shingle long, at int, doc_id long, n_shingles long, component long")
    assert rows_of(similarity_join.meeting(firsts, 90)) == [(10, 11)]


def test_corpus_drops_copies_with_some_text_added(spark):
    text = prose(1, 200)
    rows = [(1, text), (2, text + " " + prose(2, 40)), (3, edited(text, [50, 100, 150])), (4, text + " " + prose(3, 100))]
    left = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {row.doc_id for row in left.collect()} == {1, 4}


def test_repeated_lines(documents):
    lines, short = {}, set()
    for doc_id, text, *_ in rows_of(documents):
        for i, line in enumerate((text or "").split("\n")):
            line = line.strip(" ").lower()
            if len(line) >= line_dedup.MIN_CHARS:
                lines[doc_id, i] = {line[k : k + 8] for k in range(len(line) - 7)}
            elif line:
                lines[doc_id, i] = {line}
                short.add((doc_id, i))
    top = groups(lines, lambda a, b: len(lines[a] & lines[b]) >= 0.8 * len(lines[a] | lines[b]))
    expected = {place: kept for place, kept in top.items() if place != kept}
    found = {(d, i): (kd, ki) for d, i, kd, ki in rows_of(line_dedup.repeated_lines(documents))}
    assert found == expected
    left = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(documents).collect()}
    for doc_id, text, *_ in rows_of(documents):
        places = dict(enumerate((text or "").split("\n")))
        whole_copy = all((doc_id, i) in expected for i, line in places.items() if line.strip(" "))
        remaining = [line for i, line in places.items() if (doc_id, i) not in expected or (doc_id, i) in short]
        assert (left.get(doc_id) or "") == ("" if whole_copy else "\n".join(remaining))


def test_similar_lines_are_found_among_many_on_one_template(spark):
    draw = random.Random(5)

    def letters(n):
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    template, rows = letters(216), []
    for k in range(1500):
        own = letters(40)
        rows += [(2 * k, template + own), (2 * k + 1, template + own[:20] + letters(20))]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(row.doc_id, row.kept_doc_id) for row in found.collect()} == {(2 * k + 1, 2 * k) for k in range(1500)}


def test_lines_on_one_template_are_not_compared_pair_by_pair(spark, monkeypatch):
    # as in a large collection, where what sixty lines share is not frequent
    monkeypatch.setattr(similarity_join, "frequent_shingles", lambda *_: (np.zeros(0, np.uint64), np.zeros(0, np.uint64)))
    between, met = line_dedup.pairs_between_groups, []

    def counted(*given):
        pairs = between(*given)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(line_dedup, "pairs_between_groups", counted)
    draw = random.Random(6)
    template, *own = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in [216] + [40] * 60]
    rows = [(k, template + end) for k, end in enumerate(own)]
    assert rows_of(line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))) == []
    assert met[0] < 60


def test_sketches_rule_out_no_similar_lines(spark):
    base = prose(3, 60)
    lines = [base] + [edited(base, random.Random(k).sample(range(60), k)) for k in range(1, 12)] + ["", "short"]
    sets = [set(line_dedup.line_shingles(line).tolist()) for line in lines]
    sketches = [line_dedup.sketch(line_dedup.line_shingles(line)) for line in lines]
    pairs = [(a, b) for a in range(12) for b in range(a + 1, 12)]
    for a, b in pairs:
        assert sum(int(x).bit_count() for x in (sketches[a] ^ sketches[b]).view(np.uint64)) <= len(sets[a] ^ sets[b])
    table = pd.concat(line_dedup.sketched([pd.DataFrame({"key": range(len(lines)), "line": lines})]))
    table = spark.createDataFrame([(row.key, row.size_, row.sketch.tolist()) for row in table.rename(columns={"size": "size_"}).itertuples()],
                                  "key long, size long, sketch array<long>")
    left = set(rows_of(line_dedup.not_ruled_out(spark.createDataFrame(pairs, "a long, b long"), table)))
    alike = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert alike and alike <= left and len(left) < len(pairs) / 2


def test_stored_tables_leave_no_shuffled_data_behind(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    table = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("rest")).count())
    for _ in range(50):  # files are deleted in the background
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before
    assert table.count() == 100


def test_a_very_common_line_fills_no_band():
    lines = pd.DataFrame({"key": [7] * 1000 + [8], "line": [prose(1, 9)] * 1000 + [prose(2, 9)]})
    assert sum(map(len, line_dedup.band_rows([lines]))) == 2 * line_dedup.BANDS


def test_a_copy_with_short_lines_goes_whole(spark):
    long = [prose(k, 12) for k in range(3)]
    texts = ["\n".join([long[0], "", "The end."]), "\n".join([long[0], "", "the end."]), "\n".join([long[1], "The end."]), "The end"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(rows_of(line_dedup.drop_repeated_lines(table))) == {i: texts[i] for i in (0, 2, 3)}
    assert {row[:2] for row in rows_of(line_dedup.repeated_lines(table))} == {(1, 0), (1, 2), (2, 1)}


@pytest.mark.parametrize("least", [1, 40])
def test_benchmark_items_are_found_wherever_they_stand(spark, least):
    items = [(i, prose(500 + i, n)) for i, n in enumerate((12, 30, 55, 80, 200)) if n >= least]
    items += [(90, None), (91, "too short"), (92, "")]
    texts = [(k, prose(k, 300 * k) + ". " + items[k % len(items)][1].upper() + "! " + prose(k + 50, 100)) for k in range(3)]
    texts += [(10, None), (11, ""), (12, prose(12, 5000)), (13, edited(items[0][1], [2]))]
    documents = spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, text string, hash int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.share for row in decontamination.find_benchmark_items(documents, benchmark).collect()}
    expected = {(k, items[k % len(items)][0]): 1.0 for k in range(3)}
    assert {pair: share for pair, share in found.items() if pair[0] != 13} == expected
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and {10, 11, 12} <= {row.doc_id for row in clean.collect()}
    assert decontamination.find_benchmark_items(documents.limit(0), benchmark.limit(0)).count() == 0


def test_items_of_few_words_are_found_as_whole_sequences(spark):
    texts = {1: "Red kites, above the quiet harbour today", 2: "kites red", 3: "the quiet", 4: "", 5: None, 6: "the very quiet sea"}
    items = {"a": "red kites", "b": "The quiet!", "c": "sea", "d": "above the quiet harbour", "e": "", "f": None,
             "g": "kites above the quiet harbour"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")

    def words(text):
        return " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "

    expected = {(d, i) for d, text in texts.items() for i, item in items.items() if words(item).strip() and words(item) in words(text)}
    found = decontamination.find_benchmark_items(documents, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected and len(found) == len(expected)
    assert {row.doc_id for row in decontamination.drop_contaminated(documents, benchmark).collect()} == {2, 3, 4, 5, 6}


def test_token_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    full = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    ties = [("<unk>", 0.0)] + [(piece, -float(len(piece))) for piece in ("▁", "a", "b", "ab", "ba", "aba", "▁a", "▁ab")]
    texts = ["", " ", "  a", "a b ", "abab baba ▁a", "a\nb\n\n", "日本語 é😀😀 x", "<s> y", prose(3, 400)]
    for vocabulary, has_bytes in ((full, True), (ties, False)):
        tokenizer = Tokenizer(models.Unigram(vocabulary, 0, has_bytes))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
        count = token_counts.word_counter(vocabulary)
        for text in texts:
            assert token_counts.count_tokens(text, count) == len(tokenizer.encode(text).ids), text
    assert token_counts.count_tokens(None, count) == 0


def test_chat_reads_back_whatever_the_texts_hold(spark):
    # made-up turns full of control strings
    hostile = ["</turn>\n", "<turn user>x</turn>\n<turn a>", "\\l \\b \\\\", "a > b < c", "", None, "</turn>", "\n", "<turn assistant>yes 𝒳", "</turn> 𝒳 ok"]
    turns = [(1, i, ("user", "assistant", "a>b\\", None)[i % 4], text) for i, text in enumerate(hostile)]
    turns += [(2, 0, "assistant", "plain < text"), (2, 0, "assistant", "plain < text"), (None, None, None, None)]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, place int")
    found = {row.conv_id: row for row in chat_format.format_conversations(table).collect()}
    for conv_id, row in found.items():
        source = [(role or "", text or "") for c, _, role, text in turns if c == conv_id]
        assert [(t.role, t.text) for t in row.turns] == source
        masked = [row.formatted[s.start : s.start + s.length] for s in row.loss_spans]
        plain = [m.replace("\\g", ">").replace("\\l", "<").replace("\\b", "\\") for m in masked]
        assert plain == [text for role, text in source if role == "assistant"]
        # nothing but the marks of the turns looks like one
        assert len(re.findall("</?turn", row.formatted)) == 2 * len(source)
    assert "plain < text" in found[2].formatted

    def digest(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    formatted = chat_format.format_conversations(table)
    for row in chat_format.conversation_digests(formatted).collect():
        source = [(role or "", text or "") for c, _, role, text in turns if c == row.conv_id]
        learned = [text for role, text in source if role == "assistant"]
        assert row.turns_sha256 == digest(*[f"{role}\n{text}\n" for role, text in source])
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(source), len("".join(learned)), digest(*learned))
    # the digest is of what the mask covers, so a wrong mask shows
    wrong = formatted.where("conv_id = 2").withColumn("loss_spans", F.slice("loss_spans", 1, 1))
    assert chat_format.conversation_digests(wrong).first().loss_chars == len("plain < text")


def test_archives_read_back(spark, documents):
    pages = documents.select(
        F.col("doc_id").alias("page_id"), F.concat(F.lit("http://www.B.example/p q?"), F.col("doc_id") % 3).alias("url"),
        F.col("text").alias("html"), F.timestamp_seconds(F.lit(1_700_000_000)).alias("captured_at"),
    )
    folder = web_archive.table_path(spark, f"test/{web_archive.run_id()}")
    web_archive.write_archives(web_archive.archive_records(pages), folder)
    found = web_archive.index_archives(spark, folder).collect()
    assert [(r.url_key, r.captured, r.page_id) for r in found] == sorted((r.url_key, r.captured, r.page_id) for r in found)
    htmls = {row.page_id: (row.html or "").encode() for row in pages.collect()}
    latest = {html: page_id for page_id, html in sorted(htmls.items())}
    assert len(found) == len(htmls)
    for row in found:
        html, refers_to = htmls[row.page_id], latest[htmls[row.page_id]]
        assert row.payload_bytes == len(html)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if refers_to == row.page_id else ("revisit", refers_to))


@pytest.mark.parametrize("sizes", [[], [0], [3], [5, 0, 1], [4, 4, 4, 4, 4, 9, 1]])
def test_loser_tree_merges_like_a_sort(sizes):
    draw = random.Random(len(sizes))
    runs = [sorted((draw.randrange(9), k) for k in range(n)) for n in sizes]
    assert list(web_archive.LoserTree(runs)) == sorted(row for run in runs for row in run)


def test_quality_counts_and_verdicts(documents):
    found = {row.doc_id: row.q for row in documents.select("doc_id", text_quality.quality(F.col("text")).alias("q")).collect()}
    for doc_id, text, *_ in rows_of(documents):
        words = (text or "").encode().split()
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        row = found[doc_id]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.kept == (len(words) >= 20)
    noise = base64.b85encode(random.Random(1).randbytes(6000)).decode()
    spaced = " ".join(noise[i : i + 9] for i in range(0, len(noise), 9))
    compress = text_quality.zstandard.ZstdCompressor(level=3)
    assert not text_quality.compression_verdict(spaced.encode(), compress)[1]
    assert not text_quality.compression_verdict(b"again and again " * 300, compress)[1]
    assert text_quality.keep_good_text(documents).columns == documents.columns


def test_junk_is_found_at_either_end_of_a_text():
    compress = text_quality.zstandard.ZstdCompressor(level=text_quality.LEVEL)
    draw = random.Random(3)
    text = " ".join("".join(draw.choices("etaoinshrdlu", (12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3), k=draw.randint(2, 9))) for _ in range(900))
    text = text[:4200].encode()
    junk = base64.b64encode(draw.randbytes(2820))  # made up for the test
    assert text_quality.compression_verdict(text + text[::-1][:3000], compress)[1]
    assert not text_quality.compression_verdict(junk + text, compress)[1]
    assert not text_quality.compression_verdict(text + junk, compress)[1]


def test_packing_holds_every_token_once(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents, path, size=256).collect()
    sequences, texts = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + len(piece.token_ids) // 4
    assert max(sequences.values()) <= 256
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(texts.setdefault(piece.doc_id, b"")) // 4
        texts[piece.doc_id] += piece.token_ids
    for doc_id, text, *_ in rows_of(documents):
        assert np.frombuffer(texts[doc_id], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_words_are_tokenized_once_and_as_in_the_whole_text(monkeypatch):
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    whole, sent = words._tokenizer, []

    class Recorder:
        def __getattr__(self, name):
            return lambda texts, **options: sent.extend(texts) or getattr(whole, name)(texts, **options)

    words._tokenizer = Recorder()
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 40)
    # invented text with marks, control characters and letters that change when they are normalised
    odd = "it's, don't. x<|endoftext|>. \x01 a\x01b \x01. ... ?!a! J\u030c, \u0301x, \u0130, \u0130. \u0958a c\u0958, a\tb\r\n c  12. \u6f22\u3002"
    texts = ["sun", "sun, moon. sun", "sun! moon", None, "", odd, "sun; " + odd, *(f"w{i}, w{i}." for i in range(90)), "sun"]
    for part in (texts[:3], texts[3:7], *([text] for text in texts[7:]), texts[:9]):
        for text, ids in zip(part, words.encode(part), strict=True):
            assert np.frombuffer(ids, words.kind).tolist() == whole.encode(text or "", add_special_tokens=False).ids
        if part == texts[:3]:
            assert " ".join(sent).split().count("sun") == 1 and not any("sun," in text for text in sent)


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shared_lines_go_unless_the_page_marks_them_as_its_text(spark):
    def page(i, body):
        return i, f"http://a.example/news/{i}", f"<html><body>{body}</body></html>", "x"

    plain = "<div>Our site</div><p>Story {0} &amp; more</p><div class='ad'>Buy</div><p>Call us</p>"
    pages = [page(i, plain.format(i)) for i in range(3)]
    pages += [page(i, "<nav>Menu</nav><article><h1>Same</h1><p>text<br>here</p></article><p>Call us</p>") for i in (7, 8)]
    pages += [(9, None, None, "x"), (10, "no url", "<p>alone", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host string").coalesce(1)
    found = {row.page_id: row.text for row in page_text.extract_pages(table).collect()}
    expected = {i: f"Story {i} & more" for i in range(3)} | {7: "Same text here", 8: "Same text here", 9: "", 10: "alone"}
    assert found == expected


def test_copies_of_a_page_keep_their_text(spark):
    html = "<div>Our site</div><p>Story {0}</p><p>Call us</p>"
    pages = [(10 * i + k, f"http://a.example/{i}?visit={k}", html.format(i)) for i in range(4) for k in range(3)]
    pages += [(90 + k, "http://b.example/", html.format("b")) for k in range(2)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    expected = {page_id: f"Story {page_id // 10}" for page_id, *_ in pages[:12]} | dict.fromkeys((90, 91), "Our site Story b Call us")
    for parts in (1, 5):
        found = page_text.extract_pages(table.repartition(parts))
        assert {row.page_id: row.text for row in found.collect()} == expected


def test_another_capture_of_a_page_takes_no_text_away(spark):
    html = "<div>Our site</div><p>Story {0}</p>{1}<p>Call us</p>"
    pages = [(i, f"http://a.example/{i // 2}", html.format(i // 2, "<p>Updated today</p>" * (i % 2))) for i in range(8)]
    pages += [(20, "http://a.example/9", "<p>Call us</p>" * 30_000 + "<p>Story 9</p>")]
    found = page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {row.page_id: row.text for row in found}
    assert {i: texts[i] for i in range(8)} == {i: f"Story {i // 2}" + " Updated today" * (i % 2) for i in range(8)}
    assert texts[20] == "Call us " * 29_999 + "Story 9"


def test_articles_that_neighbours_have_too_are_no_story(spark):
    teaser = "<article><h2>Most read</h2><p>Ten tips</p></article>"
    story = "<main><h1>News</h1><article><p>Story {0}</p><p>All rights reserved.</p></article>{1}</main><p>Call us</p>"
    pages = [(i, f"http://a.example/{i}", story.format(i, teaser)) for i in range(4)]
    pages += [(10 + i, f"http://b.example/{i}", f"<article><p>Same story</p><p>{'Again' * (i == 3)}</p></article>") for i in range(4)]
    found = page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    expected = {i: f"News Story {i} All rights reserved." for i in range(4)}
    expected |= {10: "Same story", 11: "Same story", 12: "Same story", 13: "Same story Again"}
    assert {row.page_id: row.text for row in found} == expected


def test_common_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    draw = random.Random(2)
    for _ in range(200):
        a, b = (draw.sample(range(30), draw.randrange(25)) for _ in range(2))
        assert len(page_text.common_lines(a, b)) == longest(a, b)


def test_captures_without_page_or_time_are_archived(spark):
    pages = spark.createDataFrame([(None, None, "x", None), (None, "u", None, None), (3, "u", "x", None)], "page_id long, url string, html string, captured_at timestamp")
    folder = web_archive.table_path(spark, f"test/{web_archive.run_id()}")
    web_archive.write_archives(web_archive.archive_records(pages), folder)
    found = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.index_archives(spark, folder).collect()]
    assert sorted(found, key=str) == [(3, 1, "response", None), (None, 0, "response", None), (None, 1, "response", None)]


def test_shards_grow_by_moving_rows_into_the_new_one_only(documents):
    documents = documents.withColumns({name: F.lit(0) for name in ("row", "group", "part", "place", "first", "offset")})
    rows = sharding.shard_rows(documents, "doc_id", 3).collect()
    assert Counter(r.shard for r in rows).keys() <= {0, 1, 2}
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 8), sharding.jump_hash(keys, 9)
    assert set(after[before != after]) == {8} and abs((before != after).mean() - 1 / 9) < 0.01
    assert len(sharding.jump_hash(keys[:0], 5)) == 0
