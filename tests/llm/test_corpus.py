"""Corpus jobs against brute force, exact round trips and held-out texts, on small tables with odd rows."""

import collections
import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from themeflow.llm import chat, common, components, exact_search, language, lengths, line_chunks, mixing, packing, rotated_codes, sharding, simhash, tokens

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, row long, `class` string"


def write_docs(spark, folder, rows):
    """Documents of (id, text, lang, source), with further columns named like those that the jobs work with."""
    filled = [(i, t, lang, source, len(t or ""), "x", 1, None) for i, t, lang, source in rows]
    spark.createDataFrame(filled, DOCS).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    """Invented texts in two languages, with copies, and odd rows at the end."""
    rng = random.Random(3)
    words = {"en": "the of and to in that stone river window holding morning".split(), "de": "der und nicht ein von über Stein Fluß Fenster halten Morgen".split()}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "", "", ".", ".\n"]) for _ in range(n))
    out = [(i, text(lang := rng.choice(["en", "de"]), rng.randint(1, 400)), lang, rng.choice("abc")) for i in range(120)]
    out += [(200 + i, out[i][1], out[i][2], "a") for i in range(10)]
    return out + [(300, None, None, None), (301, "", "en", "b"), (302, "!!", None, None), (303, out[0][1] * 60, "en", "c"), (7, out[7][1], out[7][2], out[7][3]), (None, "no id here", "en", "a")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    return write_docs(spark, str(tmp_path_factory.mktemp("docs")), rows)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write_docs(spark, str(tmp_path_factory.mktemp("none")), [])


def test_the_mix_meets_its_targets(spark, folder, rows):
    mixed = mixing.mixed_documents(spark, folder).collect()
    assert len(mixed) == len(rows)
    by_source = collections.defaultdict(list)
    for r in mixed:
        by_source[r["source"]].append(r)
        assert r["taken"] in [r["size"] * k for k in range(4)]
    total, weights = sum(r["size"] for r in mixed), {"a": 5, "b": 2, "c": 1, None: 5}
    target, capped = {}, set()
    while True:  # the rule, step by step
        left = total - sum(target[s] for s in capped)
        target |= {s: left * w / sum(weights[x] for x in weights if x not in capped) for s, w in weights.items() if s not in capped}
        over = {s for s in weights if s not in capped and target[s] > 3 * by_source[s][0]["source_size"] + 1e-6}
        if not over:
            break
        capped |= over
        target |= {s: 3.0 * by_source[s][0]["source_size"] for s in over}
    for source, docs in by_source.items():
        assert docs[0]["source_size"] == sum(r["size"] for r in docs)
        assert docs[0]["target"] == pytest.approx(target[source])
        assert abs(sum(r["taken"] for r in docs) - target[source]) <= max(0.01 * target[source], max(r["size"] for r in docs) / 2)


def test_fingerprint_groups_equal_brute_force(spark, folder, rows):
    def by_hand(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [simhash.xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    found = simhash.document_groups(spark, folder).collect()
    prints = {i: by_hand(t) for i, t, _, _ in rows if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        lower = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if lower == group:
            break
        group = lower
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", group[r["doc_id"]])


@pytest.mark.parametrize("crowd", [2000, 1])
def test_anchors_lose_no_close_pair(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(5)
    near = [int(x) ^ sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for x in rng.integers(0, 2**63, 60, np.uint64) for k in range(6)]
    prints = np.unique(np.array(near, np.uint64))
    sent = [b for b in simhash.to_anchors([simhash.pa.RecordBatch.from_arrays([simhash.pa.array(prints.view(np.int64))], ["f"])])]
    table = simhash.pa.Table.from_batches(sent).sort_by("anchor")
    links = simhash.pa.Table.from_batches(simhash.compare(table.to_batches(max_chunksize=97))).to_pydict()
    joined = simhash.Joined(len(prints))
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    joined.new(np.array([place[a] for a in links["a"]]), np.array([place[b] for b in links["b"]]))
    expected = simhash.Joined(len(prints))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    expected.new(a, b)
    assert (joined.root == expected.root).all()


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(components.connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_lengths_and_packing_keep_every_id(spark, folder, rows):
    tokenizer = Tokenizer.from_str(tokens.tokenizer_definition())
    ids = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    pieces = packing.packed_documents(spark, folder).collect()
    by_hand = collections.Counter()
    for i, text, _, _ in rows:
        whole = np.array([*ids(text), 2], "<u4")
        by_hand.update((i, at, zlib.crc32(whole[at : at + 4096].tobytes()), len(whole)) for at in range(0, len(whole), 4096))
    assert collections.Counter((r["doc_id"], r["start"], r["ids_crc32"], r["doc_tokens"]) for r in pieces) == by_hand
    sequences = collections.defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) <= sum(r["length"] for r in pieces) / 4096 * 1.05 + 1
    sizes = sorted(len(ids(text)) for _, text, _, _ in rows)
    totals = lengths.document_lengths(spark, folder)
    for limit in (sizes[3] + 1, 100, 10**6):
        answer = lengths.at_limit(totals, limit).first()
        assert (answer["tokens_kept"], answer["documents_longer"]) == (sum(min(n, limit) for n in sizes), sum(n > limit for n in sizes))
    above = lengths.at_limit(totals.filter("tokens > 9"), 4).first()
    longer = [n for n in sizes if n > 9]
    assert above.asDict() == {"tokens": 4, "documents": 0, "documents_longer": len(longer), "tokens_longer": sum(longer), "share_within": 0.0, "tokens_kept": 4 * len(longer)}
    assert lengths.at_share(totals, 0.5).first()["tokens"] == sizes[(len(sizes) - 1) // 2]


def test_the_encoder_equals_the_tokenizer():
    definition = tokens.tokenizer_definition()
    odd = ["A.b, C.. d.,e .f. x'S it's. É. á. Á, \x1c q\x00. \x00 w\x85z\xa0k. <|endoftext|> a!<|endoftext|>. it's!? größe## größer naïve ÿ÷ß ΟΔΟΣ, 12.5, İx.", "", "x" * 5000]
    plain = Tokenizer.from_str(definition)
    assert tokens.encoder(definition)(odd) == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in odd]


def test_shards_are_even_and_computable(spark, folder, rows):
    placed = sharding.sharded_documents(spark, folder).collect()
    counts = collections.Counter(r["shard"] for r in placed)
    assert len(placed) == len(rows) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in placed) == [(s, i) for s in range(8) for i in range(counts[s])]
    for n in (1, 2, 17, 1000):
        places = sharding.permute(np.arange(n), n)
        assert sorted(places) == list(range(n)) and (sharding.permute(places, n, back=True) == np.arange(n)).all()


def test_searches_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(1)
    kept = {i: [float(np.float32(x)) for x in rng.normal(size=16)] for i in range(300)} | {i: [0.5] * 16 for i in range(300, 360)}
    odd = [(900, None), (920, [None] * 16), (940, [float("nan")] * 16), (960, [float("inf")] * 16), (None, [1.0] * 16)]
    spark.createDataFrame([*kept.items(), *odd], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors, ids = np.array(list(kept.values())), np.array(list(kept))

    def best(matrix, query, n):
        scores = matrix @ matrix[query]
        return [int(i) for i in ids[np.lexsort((ids, -scores))] if i != query][:n]

    found = collections.defaultdict(list)
    for r in exact_search.highest_scores(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert found == {q: best(np.floor(vectors * 256).astype(int), q, 5) for q in range(0, 360, 50)}
    near = collections.defaultdict(list)
    for r in rotated_codes.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        near[r["query_id"]].append(r["vec_id"])
        assert r["score"] == pytest.approx(float(vectors[r["query_id"]] @ vectors[r["vec_id"]]))
    hits = [len(set(near[q]) & set(best(vectors, q, 20))) / 20 for q in range(0, 300, 20)]
    assert np.mean(hits) > 0.9 and near[300][:3] == best(vectors, 300, 3)


def test_held_out_texts_get_their_language(spark, folder, rows):
    found = {r["doc_id"]: r for r in language.document_languages(spark, folder).collect()}
    known = {i: lang for i, t, lang, _ in rows if lang and t and len(t) > 20 and i is not None}
    right = [found[i]["lang_pred"] == lang for i, lang in known.items() if found[i]["held_out"]]
    assert len(right) > 10 and np.mean(right) > 0.95
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0) for i in (300, 301, 302))


def test_copies_leave_every_language_its_dictionary(spark):
    rows = [(i, "the same stone " * 9, "en") for i in range(3000)] + [(5000 + i, f"river number {chr(97 + i)}", "en") for i in range(20)]
    learned = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["en"]
    expected = {t for i, t, _ in rows if zlib.crc32(str(i).encode()) % 4 != 2}
    assert len(learned) == sum(len(language.words(t)) for t in expected) and all(language.words(t) in learned for t in expected)


def test_every_language_is_learned(spark):
    rng = random.Random(4)
    vocabulary = {f"l{k:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for k in range(130)}
    rows = [(i, " ".join(rng.choices(own, k=30)), lang) for i, (lang, own) in enumerate([*vocabulary.items()] * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("lang", language.classify(docs["text"], language.learn(docs)).alias("found")).collect()
    assert all(r["found"]["lang"] == r["lang"] and r["found"]["margin"] > language.LEAST_MARGIN for r in found)


def test_passages_seen_before_go(spark, tmp_path):
    line = lambda n: f"Sentence {n} of a passage that more than one document holds.\n"
    passage = "".join(map(line, range(12)))
    rows = [(1, "Before.\n" + passage + "After.\n", "en", "a"), (2, "Another start.\nAnd more.\n" + passage + "Another end.\n", "en", "a"), (3, "Alone.\n" + line(99), "en", "b"), (4, None, None, None), (5, "", "en", "a")]
    folder = write_docs(spark, str(tmp_path), rows)
    texts = {r["doc_id"]: r["text"] for r in line_chunks.deduplicated_lines(spark, folder).collect()}
    assert [texts[i] for i in (1, 3, 4, 5)] == [rows[0][1], rows[2][1], None, ""]
    assert len(texts[2]) < len(rows[1][1]) / 2 and texts[2].startswith("Another start.\n") and texts[2].endswith("Another end.\n")


def test_short_passages_go_whatever_surrounds_them(spark, tmp_path):
    # Made-up sentences.
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    lines = lambda n: [f"{words(rng.randint(9, 14))}{rng.choice(['. ', '.' + chr(10)])}" for _ in range(n)]
    rows, expected = [], {}
    for i, n in enumerate([1, 2, 3, 4, 5, 6, 7] * 12):
        passage = "".join(lines(n)) if n > 1 else words(51) + ". "
        before, after = "".join(lines(rng.randint(0, 5))), "".join(lines(rng.randint(0, 5)))
        rows += [(i, "".join(lines(3)) + passage + "".join(lines(2)), "en", "a"), (1000 + i, (before + passage + after).rstrip(), "en", "a")]
        expected |= {i: rows[-2][1], 1000 + i: (before + after).rstrip()}
    short = "One.\nTwo.\nThree.\n" * 3
    rows += [(2000, short, "en", "a"), (2001, "Again and again it is said in the very same words here.\n" * 5, "en", "a"), (2002, "Only this.\n" + short[:40], "en", "a")]
    expected |= {2000: short, 2001: rows[-2][1][: 2 * len(rows[-2][1]) // 5], 2002: rows[-1][1]}
    found = {r["doc_id"]: r for r in line_chunks.deduplicated_lines(spark, write_docs(spark, str(tmp_path), rows)).collect()}
    assert {i: r["text"].rstrip() for i, r in found.items()} == {i: t.rstrip() for i, t in expected.items()}
    assert all((found[1000 + i]["removed_chunks"], found[1000 + i]["removed_lines"]) == (1, i % 7 + 1) for i in range(84))


def test_the_best_branch_is_formatted_and_read_back(spark):
    # Made-up chat turns; one text imitates the template's control strings.
    tricky = "<|end|> <|| <|start|>assistant<|text|>"
    rows = [("t", 1, None, "user", tricky, 0.0), ("t", 2, 1, "assistant", "low", 0.1), ("t", 3, 1, "assistant", tricky, 0.9), ("t", 4, 3, "user", None, 0.5), ("t", 5, 4, "assistant", "end", 0.9), ("u", 1, 2, "user", "cycle", 1.0), ("u", 2, 1, "user", "cycle", 1.0), ("v", 1, 99, None, "orphan", None)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    made = chat.format_conversations(messages).withColumn("turns", chat.read_turns(chat.F.col("conversation"))).collect()
    read = {r["tree"]: [tuple(t) for t in r["turns"]] for r in made}
    assert read == {"t": [("user", tricky), ("assistant", tricky), ("user", ""), ("assistant", "end")], "v": [("", "orphan")]}
    learned = next([r["conversation"][s["start"] : s["start"] + s["length"]] for s in r["loss"]] for r in made if r["tree"] == "t")
    assert [t.replace("<||", "<|") for t in learned] == [tricky, "end"]
    assert chat.format_conversations(messages, best=2).count() == 3


def test_digests_of_numbered_turns(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", None)], "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(rows).first()
    assert (row["n_turns"], row["loss_chars"], row["turns_sha256"]) == (2, 1, hashlib.sha256(b"user\n\nassistant\nb\n").hexdigest())
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_turns_without_a_conversation_are_kept_as_one(spark):
    # Made-up chat turns.
    rows = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c")], "conv_id long, turn long, role string, text string")
    assert {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(rows).collect()} == {None: (2, 1), 1: (1, 0)}


def test_the_pipeline_keeps_columns_and_takes_empty_tables(spark, folder, nothing, rows):
    docs = common.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= 3 * len(rows)
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 0
    assert corpus_pipeline.run(spark, nothing).count() == 0


@pytest.mark.parametrize("job", [mixing.mixed_documents, simhash.document_groups, lengths.document_lengths, line_chunks.deduplicated_lines, packing.packed_documents, sharding.sharded_documents, language.document_languages])
def test_an_empty_table_gives_an_empty_result(spark, nothing, job):
    assert job(spark, nothing).count() == 0
