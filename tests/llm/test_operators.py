"""Operators over training text against brute force, on small made-up rows with odd cases."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from logpulse.llm import (
    components,
    decontaminate,
    language,
    mixing,
    passages,
    quality,
    secret_scan,
    simhash,
    substrings,
    token_shards,
    url_filter,
)

SYLLABLES = "ta ro mi len sor da vik pu ne gal tri os em".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, edited copies, shared passages, and odd rows."""
    rng = random.Random(5)
    rows = [prose(rng, rng.randint(1, 160)) for _ in range(40)]
    shared = prose(rng, 60)
    rows += [f"{prose(rng, 30)} {shared}\n{prose(rng, 20)}" for _ in range(4)]
    rows += [rows[0], rows[0], rows[1] + " more", "la " * 120, "a b c " * 30, "é" * 60, "é" * 61]
    rows += [None, "", " \t\n", "one", "one two", prose(rng, 5_000)]
    docs = [(i * 3, t) for i, t in enumerate(rows)]
    return docs + [docs[5], (docs[5][0], "other text under a used id")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, size long, id_a string").repartition(3)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, texts):
    windows = Counter()
    for _, text in texts:
        words = split_words(text)
        windows.update(tuple(words[i : i + 35]) for i in range(len(words) - 34))
    expected = Counter()
    for doc_id, text in texts:
        words = split_words(text)
        gone = [False] * len(words)
        for i in range(len(words) - 34):
            if windows[tuple(words[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        expected[doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    assert Counter(tuple(r) for r in passages.remove_repeated_passages(docs).collect()) == expected


@pytest.mark.parametrize("crowded", [1_000, 3])
def test_repeated_bytes(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED_TEXTS", crowded)
    first = {}
    for doc_id, text in texts:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(doc_id, first.get(data[i : i + 50], doc_id))
    expected = Counter()
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept] += 1
    found = substrings.remove_repeated_bytes(docs).collect()
    assert Counter((*r[:4], bytes(r["kept"])) for r in found) == expected


@pytest.mark.parametrize("alphabet", [1, 2, 4, 300])
def test_suffix_array(alphabet):
    rng = np.random.default_rng(alphabet)
    for n in [*range(12), 100, 101, 102]:
        values = rng.integers(1, alphabet + 1, n)
        assert substrings.suffix_array(values).tolist() == sorted(range(n), key=lambda i: values[i:].tolist())


def simple_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = [simple_fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(texts[k][0] for k in range(len(texts)) if group[k] == g) for g in group}
    expected = Counter((texts[k][0], f"{prints[k]:016x}", smallest[group[k]]) for k in range(len(texts)))
    assert Counter(tuple(r) for r in simhash.near_duplicates(docs).collect()) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(smallest.values())


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_texts_without_own_id_are_kept(spark, broadcast_bytes):
    rng = random.Random(12)
    one, two, three, four = (prose(rng, 80) for _ in range(4))
    rows = [(None, one), (None, two), (None, two), (None, None), (7, three), (7, four), (7, four), (8, four), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        kept = Counter(tuple(r) for r in simhash.drop_near_duplicates(docs).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert kept == Counter([(None, one), (None, two), (None, None), (7, three), (7, four)])


def test_crowded_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 4)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(5)}
    for _ in range(6):
        prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in prints}
    prints = sorted(prints)
    links = simhash.link_fingerprints(spark.createDataFrame([(simhash._signed(p),) for p in prints], "bits long"))
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    group = {p: p for p in prints}
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    pairs = {(group[p], found.get(simhash._signed(p), simhash._signed(p))) for p in prints}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id * 2 a", "id * 2 + 2 b").union(spark.sql("select 7L a, 7L b"))
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {2 * i: 0 for i in range(301)}


def test_benchmark_leaks(spark):
    rng = random.Random(9)
    items = [prose(rng, 30) for _ in range(6)]
    edited = items[1][:40] + "x" + items[1][41:80] + items[1][81:]
    rows = [
        (1, f"{prose(rng, 50)} {items[0].upper()} {prose(rng, 9)}"),
        (2, f"{prose(rng, 9)} {edited} end"),
        (3, prose(rng, 300)),
        (4, items[2][: len(items[2]) // 2]),
        (5, items[3]),
        (5, items[3]),
        (6, None),
        (7, ""),
        (None, "short"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "tiny")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 0, 0), (2, 1, 2), (5, 3, 0), (5, 3, 0)]
    passage = next(r for r in found if r["doc_id"] == 1)
    assert rows[0][1][passage["start"] : passage["end"]] == items[0].upper()
    assert sorted(r["doc_id"] or 0 for r in decontaminate.drop_leaks(docs, benchmark).collect()) == [0, 3, 4, 6, 7]
    assert decontaminate.drop_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_short_benchmark_items(spark):
    items = ["Yes", "ab", "aba", "is it so", "the answer is 42", "x"]
    texts = ["yes, yes", "ABABA", "is it\nso? The  answer is 42", "the answer is 42", None, "", "b"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, "")], "item_id long, text string")
    expected = set()
    for doc_id, text in enumerate(texts):
        plain = (text or "").lower().replace("\n", " ")
        for item_id, item in enumerate(items):
            places = [i for i in range(len(plain)) if plain.startswith(item.lower(), i)]
            expected |= {(doc_id, item_id, i, i + len(item), 0) for i in places}
    found = {tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    edited = {r for r in found if r[4]}
    assert found - edited == expected and {r[:2] for r in edited} == {(2, 4)}
    assert decontaminate.drop_leaks(docs, benchmark).count() == len(texts)


def test_url_rules(spark):
    rules = [("block", "net", "/"), ("allow", "shop.net", "/en/"), ("block", "org", "/a"), ("allow", "org", "/a"), ("block", None, "/")]
    urls = {
        "http://SHOP.net/en/1?x=/": ("shop.net", "/en/1", "shop.net/en/", "allow"),
        "http://www.shop.net/de": ("www.shop.net", "/de", "net/", "block"),
        "https://myshop.net/en/": ("myshop.net", "/en/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "x://org/ab#c": ("org", "/ab", "org/a", "block"),
        "http://a.com/net/": ("a.com", "/net/", None, "allow"),
        "shop.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate([*urls, None])], "page_id long, url string, host string")
    judged = url_filter.judge_urls(pages, url_filter.rule_table(spark, rules))
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    found = [(r["url"], tuple(r)[2:]) for r in judged.orderBy("page_id").collect()]
    assert found == [*urls.items(), (None, urls[None])]
    assert url_filter.judge_urls(pages, url_filter.rule_table(spark, rules).limit(0)).where("verdict = 'allow'").count() == 9


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1_000), ("c", 990), (None, 0)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # "a" stops at 30; the other 1,970 are shared 2 to 1.
    assert targets == pytest.approx({"a": 30, "b": 1970 * 2 / 3, "c": 1970 / 3, None: 0})


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(1, 40)), rng.choice("aaaab")) for i in range(400)] + [(9, None, "a"), (9, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    taken = {}
    for r in mixed.collect():
        assert 0 <= r["copies"] <= 3
        taken.setdefault(r["row"]["source"], [r["target"], 0])[1] += r["copies"] * r["size"]
    assert all(abs(target - words) <= 40 for target, words in taken.values())
    assert sorted(mixed.select("row.doc_id", "copies").collect()) == sorted(
        mixing.mix_sources(docs.repartition(7)).select("row.doc_id", "copies").collect()
    )
    assert mixing.training_mix(docs.limit(0)).count() == 0


def test_text_statistics(docs, texts):
    expected = Counter()
    for doc_id, text in texts:
        text, words = text or "", split_words(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if split_words(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)] += 1
    columns = ["row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter(tuple(r) for r in quality.text_statistics(docs).select(*columns).collect()) == expected


def test_rules_are_learned_and_applied(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, 120)) for i in range(150)]
    bad = [(i, re.sub(" ", "## ", prose(rng, 120))) for i in range(150, 200)]
    docs = spark.createDataFrame(good + bad + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(200)], "doc_id long, quality int")
    rules = quality.learn_rules(docs, labels)
    kept = {r["row"]["doc_id"] for r in quality.judge_quality(docs, rules).where("kept").collect()}
    assert kept == set(range(150))
    assert quality.learn_rules(docs, labels.limit(0)) == []


def test_known_and_random_secrets(spark):
    # These credentials are made up for the test.
    hexadecimal = hashlib.md5(b"made up").hexdigest()
    rng = random.Random(4)
    random_token = "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=64))
    rows = [
        (1, f'Password = "hunter22" and AKIA{"Z7" * 8}, {hexadecimal}'),
        (2, "token: abc; api_key:abcdef"),
        (3, f"see {random_token} here"),
        (4, "a plain " + "internationalisation" * 3),
        (5, None),
        (6, f"SIGNING_KEY={random_token[::-1]}"),
        (7, f"https://example.org/a?sig={random_token[1:]}==&v=2"),
    ]
    found = {r[0]: r[1] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[1]] == [("assign", 0, 20), ("access", 26, 46), ("hex", 48, 80)]
    assert [(s["kind"], s["start"]) for s in found[2]] == [("assign", 12)]
    assert [(s["kind"], s["start"], s["end"]) for s in found[3]] == [("random", 4, 68)]
    assert found[4] == found[5] == []
    assert [(s["kind"], s["start"], s["end"]) for s in found[6]] == [("random", 12, 76)]
    assert [(s["kind"], s["start"], s["end"]) for s in found[7]] == [("random", 26, 91)]


def test_random_keys_of_every_encoding(spark):
    # These keys are made up for the test.
    rng = random.Random(8)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    encodings = [(digits + "ABCDEF", 40), (digits + "ABCDEF", 512), (upper + "234567", 32), (upper + upper.lower() + digits, 40)]
    encodings.append((upper + upper.lower() + digits, 2_000))
    keys = ["".join(rng.choices(alphabet, k=n)) for alphabet, n in encodings]
    names = ["_".join(prose(rng, 6).split()) for _ in range(2_000)] + [prose(rng, 12).title().replace(" ", "") for _ in range(500)]
    rows = [*enumerate(f"{prose(rng, 20)} {token} {prose(rng, 20)}" for token in keys + names)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(found) > 0").collect()
    spans = {r["doc_id"]: [rows[r["doc_id"]][1][s["start"] : s["end"]] for s in r["found"]] for r in found}
    assert spans == {i: [key] for i, key in enumerate(keys)}


def test_language_by_letters(spark):
    rng = random.Random(6)
    sound = {"aa": ["lo", "ma", "re"], "bb": ["ksz", "trz", "ow"]}
    rows = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(30)), lang) for i, (lang, s) in enumerate([*sound.items()] * 60)]
    docs = spark.createDataFrame([*rows, (901, None, "aa"), (902, "12 !", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    found = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, _, lang in rows)
    assert {found[i]["lang_pred"] for i in (901, 902)} == {"und"}
    mixed = model.label([f"{rows[0][1]} {rows[0][1]} {rows[1][1]}"])[0]
    assert mixed[0] == "aa" and 0.55 < mixed[1] < 0.8


def test_rare_language_is_learned(spark):
    rng = random.Random(7)
    sound = {"aa": ["lo", "ma", "re"], "bb": ["ksz", "trz", "ow"], "cc": ["hui", "eeuw", "ij"]}
    langs = ["aa", "bb"] * 1_500 + ["cc"] * 6
    rows = [(i, " ".join("".join(rng.choices(sound[x], k=3)) for _ in range(30)), x) for i, x in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    assert model.languages == ["aa", "bb", "cc"]
    assert {r["lang_pred"] for r in language.identify_languages(docs.where("lang = 'cc'"), model).collect()} == {"cc"}


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 4097])
def test_permutation(size):
    assert sorted(token_shards.permute(np.arange(size), size, 3).tolist()) == list(range(size))


def test_token_shards_round_trip(spark, docs, texts, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    shards = token_shards.write_token_shards(docs, ranks, f"{tmp_path}/shards", sequence_tokens=64, shard_bytes=5_000)
    index = shards.collect()
    assert sorted(r["slot"] for r in index) == list(range(len(index)))
    per_shard = 5_000 // 128
    assert len(index) > 2 * per_shard
    for r in index:
        assert (int(r["path"][-10:-4]), r["row"]) == divmod(r["slot"], per_shard)
    sizes = [p.stat().st_size for p in sorted((tmp_path / "shards").glob("*.bin"))]
    assert set(sizes[:-1]) == {per_shard * 128} and sum(sizes) == len(index) * 128
    tokenizer = token_shards.Tokenizer(ranks)
    found, stream, part = Counter(), [], None
    for r in sorted(index, key=lambda r: (r["part"], r["position"])):
        if r["part"] != part:
            stream, part = [], r["part"]
        with open(r["path"].removeprefix("file:"), "rb") as file:
            file.seek(r["row"] * r["stride"])
            stream += np.frombuffer(file.read(r["stride"]), tokenizer.id_type).tolist()
        while tokenizer.end_of_text in stream:
            end = stream.index(tokenizer.end_of_text)
            found[tokenizer.decode(stream[:end])] += 1
            stream = stream[end + 1 :]
    found.pop("")
    assert found == Counter(t for _, t in texts if t)


def test_training_order():
    order = token_shards.TrainingOrder({0: 3, 2: 4}, key=7)
    slots = [*order.slots(0, 0, 2), *order.slots(0, 2, 1), *order.slots(2, 0, 4)]
    assert sorted(slots) == list(range(7))
    for part, position, count in ((1, 0, 1), (3, 0, 1), (2, 3, 2)):
        with pytest.raises(RuntimeError):
            order.slots(part, position, count)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for result in (
        passages.remove_repeated_passages(none),
        substrings.remove_repeated_bytes(none),
        simhash.near_duplicates(none),
        mixing.mix_sources(none.withColumn("source", none["text"])),
        quality.judge_quality(none, []),
        secret_scan.find_secrets(none),
        language.identify_languages(none, language.learn_languages(none.withColumn("lang", none["text"]))),
    ):
        assert result.count() == 0


def test_numerals_are_no_letters():
    assert language.letter_words("10 m² ½ ⅷx Ab") == ["m", "x", "ab"]


def test_secrets_beside_each_other_take_linear_time():
    # Made-up tokens: many known spans and many long tokens in one text.
    text = " ".join(f"{hashlib.md5(str(i).encode()).hexdigest()} {'Word' * 6}{i}" for i in range(20_000))
    chances = secret_scan.next_chances(np.zeros((secret_scan.OTHER + 1) ** 2))
    start = time.perf_counter()
    small = secret_scan._scan(text[: len(text) // 4], chances)
    quarter = time.perf_counter() - start
    found = secret_scan._scan(text, chances)
    assert time.perf_counter() - start < 12 * quarter
    assert Counter(s["kind"] for s in found) == {2: 20_000, 3: 20_000} and len(small) < 11_000


def test_mix_without_texts_agrees(docs):
    docs = docs.withColumn("source", docs["doc_id"] % 3)
    whole = mixing.mix_sources(docs).select("row.doc_id", "size", "copies", "finish_time")
    light = mixing.mix_sources(docs, keep=["doc_id"]).select("row.*", "size", "copies", "finish_time")
    assert Counter(map(tuple, whole.collect())) == Counter(map(tuple, light.collect()))
