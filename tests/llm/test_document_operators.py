"""Document operators against brute force, on small made-up rows with nulls, repeats and clashing columns."""

import collections
import hashlib
import json
import os
import random
import re
import unicodedata
import zlib
from array import array

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import decontaminate, encoding, language, packing, quality, repeats, secrets, simhash, sketches, token_counts, token_files
from larder.llm.encoding import Encoder

SCHEMA = "doc_id long, text string, lang string, source string, start int, item string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module")
def texts():
    """Invented prose with shared passages, copies, near copies and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilnorstü", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(60)
    out = {n: prose(rng.randint(1, 300)) for n in range(0, 120, 3)}
    out |= {200 + n: f"{prose(20)}\n{shared} {prose(n)}" for n in range(9)}
    out |= {300 + n: out[3] for n in range(3)} | {310: out[3] + " end.", 311: out[6].replace(" ", "  "), 312: "ab " * 300}
    return out | {400: None, 401: "", 402: " \n", 403: "?!", 404: "É", 405: "one two", 406: prose(9000)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(n, text, "xx", None, 1, "x") for n, text in texts.items()], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    out = {row.doc_id: row for row in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_encoder_equals_the_library(texts, name):
    library, own = Tokenizer.from_file(tokenizer(name)), Encoder(tokenizer(name))
    library.encode_special_tokens = True
    odd = ["a  b", "  a ", "x \n y", "don't!'s", "<|endoftext|> a", "it's.\x1cq", "Σ ΑΣ. İ", "a  b", "ﬁ ①² Ⅷ", "ét́ x", "a\n\nb\nc"]
    for text in [*filter(None, texts.values()), *odd]:
        assert own(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes(), text[:50]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_lines_without_spaces_are_encoded_and_long_chunks_not_remembered(name):
    library, own = Tokenizer.from_file(tokenizer(name)), Encoder(tokenizer(name))
    rng = random.Random(7)
    listed = "\n".join("".join(rng.choices("abcdeü.", k=6)) + rng.choice(["", "", "\n"]) for _ in range(100_000))
    unspaced = ["".join(rng.choices("的一是不了人我在", k=500)) for _ in range(50)]
    for text in [listed, *unspaced]:
        assert own(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes()
    assert max(map(len, [*own.first, *own.rest])) <= encoding.LONGEST


def test_token_counts_of_texts(spark, documents, nothing, texts):
    path = tokenizer("word_bpe_49k")
    with open(path, encoding="utf-8") as file:
        vocabulary = {*json.load(file)["model"]["vocab"]}
    letters = encoding.byte_letters()

    def count(text):
        n = 0
        for word in token_counts.WORDS.findall(unicodedata.normalize("NFC", (text or "").lower())):
            rest = word.encode().decode("latin-1").translate(letters)
            while rest:
                size = next(k for k in range(len(rest), 0, -1) if (rest[:k] + "</w>" * (k == len(rest)) in vocabulary) or rest[:k] in vocabulary)
                rest, n = rest[size:], n + 1
        return n

    got = by_id(token_counts.count_tokens(documents, path))
    assert {n: row.n_tokens for n, row in got.items()} == {n: count(text) for n, text in texts.items()}
    assert got[400].n_tokens == got[401].n_tokens == 0 and token_counts.count_tokens(nothing, path).count() == 0
    words = token_counts._counter(path)
    assert words["的" * 300] > 0 and words["word"] == 1 and {*map(len, words)} == {4}


def test_packing_places_every_piece_without_gaps(documents, nothing, texts):
    rows = packing.pack_table(documents, tokenizer("byte_bpe_50k")).collect()
    pieces, sequences, encode = collections.defaultdict(list), collections.defaultdict(list), Encoder(tokenizer("byte_bpe_50k"))
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for n, text in texts.items():
        ids, at = encode(text) + bytes(4), 0
        for k, row in enumerate(sorted(pieces[n], key=lambda r: r.piece)):
            assert (row.piece, row.start) == (k, at) and (k == 0 or row.length == 2048)
            assert row.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + row.length)])
            at += row.length
        assert at == len(ids) // 4
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_table(nothing, tokenizer("byte_bpe_50k")).count() == 0


def test_packing_plan_is_best_fit():
    rng = random.Random(1)
    lengths = sorted((rng.randint(1, 100) for _ in range(3000)), reverse=True)
    rooms = []
    for length in lengths:
        fits = [k for k, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(100 - length)
    plan = packing.plan_sequences(collections.Counter(lengths), 100)
    assert sum(n for _, _, n, _, _ in plan) == len(lengths)
    assert len({s for _, _, n, first, _ in plan for s in range(first, first + n)}) == len(rooms)


def test_token_files_round_trip(spark, documents, nothing, texts, tmp_path):
    path = tokenizer("word_bpe_49k")
    token_files.write_token_files(documents, str(tmp_path / "some"), path)
    got, encode, at = by_id(token_files.read_token_files(spark, str(tmp_path / "some"))), Encoder(path), 0
    for n in sorted(texts):
        ids = encode(texts[n]) + (1).to_bytes(4, "little")
        assert (got[n].start, got[n].n_tokens, bytes(got[n].ids)) == (at, len(ids) // 4, ids)
        at += len(ids) // 4
    token_files.write_token_files(nothing, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_codes_are_limited_and_decode():
    counts = np.array([0, *(int(1.5**k) for k in range(60))], np.int64)
    bits = token_files.code_lengths(counts)
    assert bits[0] == 0 and bits.max() <= token_files.MAX_BITS and sum(2.0 ** -int(b) for b in bits[1:]) <= 1
    ids = np.random.default_rng(2).integers(1, 61, 5000)
    data, checkpoints = token_files.encode_block(ids, bits.tobytes())
    assert (token_files.decode_block(data, checkpoints, len(ids), bits.tobytes()) == ids).all()


def test_near_duplicates(documents, nothing, texts):
    prints = {}
    for n, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        grams = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
        prints[n] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {n: n for n in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = by_id(simhash.near_duplicates(documents))
    plain = {n for n, text in texts.items() if not re.search("[A-Z]", text or "")}  # fingerprints ignore ASCII case only
    assert {n: (got[n].fingerprint, got[n].component_id) for n in plain} == {n: (f"{prints[n]:016x}", group[n]) for n in plain}
    assert simhash.near_duplicates(nothing).count() == 0


def test_large_signature_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 7)
    prints = spark.createDataFrame([(1 << a | 1 << b, 64 * a + b) for a in range(12) for b in range(a)], "simhash long, id long")
    assert {r.component for r in simhash.components(simhash.near_links(prints, 3)).collect()} == {64}


@pytest.mark.parametrize("variants", [5000, 0])
def test_repeated_passages(documents, nothing, texts, variants):
    data = {n: (text or "").encode() for n, text in texts.items()}
    strings = collections.Counter(x[k : k + 200] for x in data.values() for k in range(len(x) - 199))
    got = by_id(repeats.without_passages(documents, repeats.repeated_passages(documents, variants=variants)))
    for n, x in data.items():
        gone = np.zeros(len(x) + 1, bool)
        for k in range(len(x) - 199):
            if strings[x[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(b for b, out in zip(x, gone) if not out)
        assert (bytes(got[n].kept), got[n].n_removed) == (kept, gone.sum())
        assert got[n].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert repeats.repeated_passages(nothing).count() == 0


def test_benchmark_matches(spark, documents, nothing, texts):
    items = [("b", " ".join(texts[203].split()[15:50])), ("a", texts[405].upper()), ("a", texts[405].upper()), (None, texts[3]), ("n", None), ("e", "!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    got = by_id(decontaminate.benchmark_matches(documents, benchmark))
    for n, text in texts.items():
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            there = words(passage)
            size = min(13, len(there))
            for k in range(len(there) - size + 1) if there else ():
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == there[k : k + size]:
                        hit |= {*range(at, at + size)}
                        ids.add(item)
        assert (got[n].n_words, got[n].n_hit, got[n]["items"]) == (len(own), len(hit), sorted(ids - {None})), n
    assert decontaminate.benchmark_matches(nothing, benchmark).count() == 0
    assert {r.n_hit for r in decontaminate.benchmark_matches(documents, benchmark.limit(0)).collect()} == {0}


def test_proximity_matches_short_items_and_any_place(spark):
    item = lambda name, n: [f"{name}{k}" for k in range(n)]
    short, long, filler = item("s", 5), item("l", 40), item("f", 60)
    texts = {
        1: filler[:24] + short,
        2: filler[:20] + long[10:23] + filler[20:],  # one window, from word 20 to 32
        3: filler[:24] + long[:2] + ["new"] + long[2:4] + ["new"] + long[4:12:2] + long[12:16],  # an edited copy
        4: filler[:9] + short[3:4] + filler[9:50] + short[4:] + long[:1],
    }
    documents = spark.createDataFrame([(n, " ".join(text)) for n, text in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([("s", " ".join(short)), ("l", " ".join(long))], "item_id string, text string")
    got = by_id(decontaminate.benchmark_matches(documents, benchmark))
    assert {n: (row["items"], row.near_items) for n, row in got.items()} == {1: (["s"], 1), 2: (["l"], 1), 3: ([], 1), 4: ([], 0)}


def test_secrets_are_found_and_masked(spark, nothing):
    # All credentials here are made up for the test.
    token = "Zk3vQ9xL0aTf7WmB2sYd8RhUe5Nc"
    rows = [(1, f"é😀 Password = 'abcdefgh1' and AKIA{'Q7' * 8}."), (2, "token: short"), (3, "0a" * 20), (4, None), (5, ""), (6, f"see {token} here")]
    rows += [(10 + n, "unausgesprochenlichkeiten " * 3) for n in range(20)]
    documents = spark.createDataFrame([(n, text, "xx", None, 1, "x") for n, text in rows], SCHEMA)
    got = {n: [(s.kind, s.start, s.end) for s in row.secrets] for n, row in by_id(secrets.find_secrets(documents)).items()}
    assert got.pop(1) == [("assign", 3, 24), ("access", 30, 50)]
    assert got.pop(3) == [("hex", 0, 40)]
    assert got in ({}, {6: [("random", 4, 32)]})
    masked = by_id(secrets.redact(documents))
    assert masked[1].text == "é😀 [secret]' and [secret]." and masked[2].text == "token: short" and masked[4].text is None
    assert secrets.find_secrets(nothing).count() == 0 and secrets.redact(nothing).columns == nothing.columns


def test_sketches_estimate_likeness(spark, nothing, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    order = sorted(texts)
    edited = {n: (texts[n] or "")[: len(texts[n] or "") * 3 // 4] + " " + (texts[after] or "")[:300] for n, after in zip(order, order[1:] + order[:1])}
    rows = [(n, text, edited[n], n) for n, text in texts.items()]
    both = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint long")
    got, off = by_id(sketches.compare_texts(both, "doc_id", "text", ["other"])), []
    for n, text in texts.items():
        a, b = shingles(text), shingles(edited[n])
        off.append(abs(got[n].near_other - (len(a & b) / len(a | b) if a | b else 1)))
        off.append(abs(got[n].contained_in_other - (len(a & b) / len(a) if a else 1)))
    assert max(off) < 0.35 and sum(off) / len(off) < 0.08
    assert got[300].fingerprint == got[3].fingerprint and got[400].fingerprint == ""
    assert sketches.compare_texts(nothing, "doc_id", "text", ["source"]).count() == 0


def test_merged_sketches_describe_both_texts(spark, texts):
    """Shingles do not cross a text's end, so the merged sketch is that of all shingles of both."""
    long, short = texts[406].split(), texts[3].split()
    pairs = [(long[:5000], long[4996:]), (short[:40], short[36:]), (long, short[:9]), (short, [])]
    rows = [(n, " ".join(a), " ".join(b)) for n, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "doc_id long, a string, b string")
    a, b = sketches.sketch(df.a), sketches.sketch(df.b)
    for row in df.select("doc_id", a.alias("a"), b.alias("b"), sketches.merged(a, b).alias("both"), sketches.merged(b, a).alias("turned")).collect():
        every = sorted({*row.a, *row.b})
        assert row.both == row.turned and {*row.both} <= {*every} and row.both == every[: len(row.both)] and len(row.both) >= min(len(every), sketches.LEAST)
    whole = df.where("doc_id = 0").select(sketches.sketch(F.lit(texts[406])).alias("whole"), sketches.merged(a, b).alias("both")).first()
    assert whole.whole == whole.both


def test_known_secrets_equal_plain_search(spark, tmp_path):
    """Patterns that overlap, many times in one text; all credentials are made up for the test."""
    rng = random.Random(11)
    parts = ["token=", "API-key: ", "PassWord = '", "AKIA", "0a1b2c3d" * 4, "Q7" * 8, "=", ".", " ", "é", "😀", "\n", "secret", "abcdefgh", "'", "x" * 20]
    texts = {n: "".join(rng.choices(parts, k=rng.randint(0, 60))) for n in range(200)} | {300: None, 301: "token=abcdefgh1 " * 20_000}
    df = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got, masked = by_id(secrets.document_secrets(spark, str(tmp_path))), by_id(secrets.redact(df))
    assert got.keys() == texts.keys()
    for n, text in texts.items():
        known = []
        for place, (kind, pattern, group, least) in enumerate(secrets.PATTERNS):
            known += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(known))
        assert got[n].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), n
        assert (got[n].n_assign, got[n].n_access, got[n].n_hex) == tuple(sum(k[1] == place for k in known) for place in range(3))
        found = [(int(start), int(end), kind) for kind, start, end in (span.split(":") for span in got[n].spans.split(",") if span)]
        assert not any(kind == "random" and start < k[2] and k[0] < end for start, end, kind in found for k in known[:1000])
        out, at = "", 0
        for start, end, _ in found:
            out, at = out + (text[at:start] + "[secret]" if start >= at else ""), max(at, end)
        assert masked[n].text == (None if text is None else out + text[at:])


def test_languages(spark, documents, nothing):
    rng = random.Random(3)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    known = spark.createDataFrame([(n, speak("abcde" if n % 2 else "uvwxy", 60), "ab" if n % 2 else "uv") for n in range(40)], "doc_id long, text string, lang string")
    model = language.fit(known)
    asked = [(1, speak("abcde", 50)), (2, speak("uvwxy", 70) + " " + speak("abcde", 30)), (3, None), (4, "12 !"), (5, "")]
    got = by_id(language.identify(spark.createDataFrame(asked, "doc_id long, text string"), model))
    assert [got[n].lang_pred for n in range(1, 6)] == ["ab", "uv", "und", "und", "und"]
    assert got[2].languages == ["uv", "ab"] and abs(got[2].score - 0.7) < 0.05 and got[1].languages == ["ab"]
    assert {r.lang_pred for r in language.identify(documents, language.fit(nothing)).collect()} == {"und"}


def test_texts_in_several_languages_stay(spark):
    rng = random.Random(6)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    groups = ["abcde", "fghij", "uvwxy"]
    rows = [(n, speak(groups[n % 3], 60), groups[n % 3]) for n in range(30)]
    rows += [(50, " ".join(speak(g, n) for g, n in zip(groups, (40, 30, 30))), None), (51, None, None), (52, "12 !", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda df: {row.doc_id for row in corpus_pipeline.known_language(spark, df, "").collect()}
    assert kept(documents) == {*range(30), 50}
    assert kept(documents.withColumn("lang", F.lit(None).cast("string"))) == {*range(30), 50, 51, 52}
    mixed = by_id(language.identify(documents, language.fit(documents)))
    assert sorted(mixed[50].languages) == groups and abs(mixed[50].score - 0.4) < 0.05
    assert all(mixed[n].languages == [groups[n % 3]] and mixed[n].score == 1 for n in range(30))


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    """Each stage on nulls, empty texts and a column that operators use themselves; all texts are made up."""
    rng = random.Random(8)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(n))
    texts = {n: (speak("abcdefgh" if n % 2 else "qrstuvwx", 60), "ab" if n % 2 else "uv") for n in range(40)}
    passage = speak("abcdefgh", 20)
    texts |= {50: (texts[1][0], None), 51: (speak("qrstuvwx", 80), None), 52: (None, "ab"), 53: ("", None), 54: ("12 !", None)}
    texts |= {55: (f"{speak('abcdefgh', 30)} {passage}", "ab"), 56: (f"{speak('abcdefgh', 50)} password = 'abcdefgh1'", "ab")}
    rows = [(n, text, lang, "s", len(text or ""), "x") for n, (text, lang) in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, secrets string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", passage), ("n", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), {}
    for name, stage in stages.items():
        own = stage(spark, documents, str(tmp_path))
        kept[name] = by_id(own) if name != "packing" else {row.doc_id for row in own.collect()}
        assert name == "packing" or own.columns == documents.columns
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
    assert kept["language"].keys() == texts.keys() - {52, 53, 54}
    assert (kept["language"][50].lang, kept["language"][51].lang, kept["language"][1].lang) == ("ab", "uv", "ab")
    assert kept["near duplicates"].keys() == texts.keys() - {50, 53, 54} | ({54} & kept["near duplicates"].keys())
    assert kept["benchmark passages"].keys() == texts.keys() - {55}
    assert kept["secrets"].keys() == texts.keys() and kept["secrets"][56].text.endswith(" [secret]'") and kept["secrets"][52].text is None
    assert kept["packing"] == texts.keys()
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == texts.keys() - {50, 52, 53, 54, 55}


def test_repetitive_items_and_texts(spark):
    words = ["one", "two"] * 1000
    documents = spark.createDataFrame([(1, " ".join(words)), (2, "two one"), (3, " ".join(words[:13] + ["x"] + words[:12]))], "doc_id long, text string")
    got = by_id(decontaminate.benchmark_matches(documents, documents.where("doc_id = 1").withColumnRenamed("doc_id", "item_id")))
    assert {n: row.n_hit for n, row in got.items()} == {1: 2000, 2: 0, 3: 13}


def test_random_tokens_are_found(spark):
    """Uniformly random tokens, made up for the test, among ordinary long words."""
    rng, kinds = random.Random(9), ["0123456789abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]
    tokens = {n: "".join(rng.choices(kinds[n % 3], k=rng.choice([24, 32, 40, 64]))) for n in range(150)}
    rows = [(n, f"see {token} here") for n, token in tokens.items()] + [(1000 + n, "unausgesprochenlichkeiten " * 3) for n in range(50)]
    got = by_id(secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert len(got.keys() & tokens.keys()) >= 0.93 * len(tokens) and max(got) < 1000
    assert all([(s.kind, s.start, s.end) for s in got[n].secrets] == [("random", 4, 4 + len(tokens[n]))] for n in got)


def test_longest_match_counts():
    rng = random.Random(4)
    tokens = {*"abc", *(f"{c}</w>" for c in "abc")} | {"".join(rng.choices("abc", k=rng.randint(2, 6))) + rng.choice(["", "</w>"]) for _ in range(60)}
    ours = token_counts.LongestMatch(tokens)
    whole = {t.replace("</w>", "$") for t in tokens}
    for _ in range(500):
        word, count = "".join(rng.choices("abc", k=rng.randint(1, 20))), 0
        rest = word + "$"
        while rest:
            rest = rest[max(k for k in range(1, len(rest) + 1) if rest[:k] in whole) :]
            count += 1
            rest = "" if rest == "$" else rest
        assert ours[word] == count
    assert ours["abx"] == 1


def test_quality(spark, documents, nothing):
    rows = [(n, "good plain words here" if n % 2 else "bad %%% words $$$", "h", f"p{n % 3}") for n in range(60)]
    known = spark.createDataFrame([*rows, (99, None, None, None)], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(60)], "doc_id long, quality int, toxic int")
    got = by_id(quality.classify(known, quality.fit(known, labels), known.host, known.path))
    assert len(got) == 61 and all(got[n].keep == bool(n % 2) for n in range(60))
    assert quality.fit(known, labels.limit(0)) is None
    assert quality.classify(nothing, None, nothing.source, nothing.lang).count() == 0
