"""The jobs on stored tables, and the pipeline, over small made-up documents."""

import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from logpulse.llm import jobs
from tests.llm.test_operators import prose, simple_fingerprint, split_words

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
URLS = ["http://A.example.net/en/1", "https://example.net/x", "http://example.com/de/?a", "http://b.org/fr/", "http://b.org", "b.org", None]
LEAK = "the quick answer to the seventh question is that no bridge carries two rivers at once"


@pytest.fixture(scope="module")
def rows():
    """Good prose of two languages and three sources, with copies, a benchmark leak, spam and odd rows."""
    rng = random.Random(21)
    texts = [(prose(rng, 90), "aa") if i % 2 else (prose(rng, 90).replace("a", "ø"), "oo") for i in range(160)]
    texts += [(texts[i][0], texts[i][1]) for i in range(5)]
    texts += [(f"{prose(rng, 60)} {LEAK} {prose(rng, 40)}", "aa")]
    texts += [(prose(rng, 90).replace(" ", "## "), "aa") for _ in range(40)]
    # A made-up credential and made-up personal data.
    texts += [(f"{prose(rng, 60)} password=hunter2222 jo@site.example +49 30 1234567, 10.0.0.1 {prose(rng, 9)}", "aa")]
    texts += [(None, None), ("", "aa"), ("one two", None)]
    return [(i, text, lang, "abc"[i % 3] if i % 50 else None, len(text or "")) for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": rows,
        "labels": [(r[0], int("##" not in (r[1] or "")), 0) for r in rows],
        "pages": [(i, url, None) for i, url in enumerate(URLS)],
        "benchmark": [(1, LEAK), (2, None)],
    }
    for name, content in tables.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def digest(text):
    return sha256(text.encode()).hexdigest()


def by_id(job):
    found = job.collect()
    result = {r["doc_id"]: r for r in found}
    assert len(result) == len(found)
    return result


def test_urls(spark, folder):
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in jobs.filter_page_urls(spark, folder).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("example.net", "/x", "net/", "block"),
        2: ("example.com", "/de/", "example.com/de/", "block"),
        3: ("b.org", "/fr/", "org/fr/", "allow"),
        4: ("b.org", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_source_mix(spark, folder, rows):
    sizes = {r[0]: len(split_words(r[1])) for r in rows}
    per_source = Counter()
    for r in rows:
        per_source[r[3]] += sizes[r[0]]
    found, again = by_id(jobs.mix_document_sources(spark, folder)), by_id(jobs.mix_document_sources(spark, folder))
    assert found == again and {i: r["size"] for i, r in found.items()} == sizes
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    targets = {rows[i][3]: r["target"] for i, r in found.items()}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    free = {s for s in targets if targets[s] < 3 * per_source[s] - 1e-6}
    assert len({round(targets[s] / weights[s], 6) for s in free}) == 1
    for source, target in targets.items():
        taken = [r["taken"] for i, r in found.items() if rows[i][3] == source]
        assert abs(sum(taken) - target) <= max(sizes.values())
    assert all(r["taken"] <= 3 * r["size"] and r["source_size"] == per_source[rows[i][3]] for i, r in found.items())


def test_quality_near_copies_and_language(spark, folder, rows):
    judged = by_id(jobs.judge_document_quality(spark, folder))
    prints = by_id(jobs.group_near_duplicates(spark, folder))
    languages = by_id(jobs.identify_document_languages(spark, folder))
    right = 0
    for doc_id, text, lang, *_ in rows:
        words = split_words(text)
        assert judged[doc_id]["n_words"] == len(words)
        assert judged[doc_id]["kept"] == (len(words) >= 50 and "##" not in text)
        assert prints[doc_id]["fingerprint"] == f"{simple_fingerprint(text):016x}"
        assert languages[doc_id]["held_out"] == (crc32(str(doc_id).encode()) % 5 == 0)
        assert (languages[doc_id]["lang_pred"] == "und") == (not text)
        right += languages[doc_id]["lang_pred"] == lang
    assert [prints[i]["component_id"] for i in range(160, 165)] == list(range(5))
    assert right >= 0.95 * len(rows)


def test_removed_passages_and_bytes(spark, folder, rows):
    words, strings = by_id(jobs.remove_repeated_passages(spark, folder)), by_id(jobs.remove_repeated_bytes(spark, folder))
    for doc_id, text, *_ in rows:
        copied, later = doc_id < 5 or 160 <= doc_id < 165, 160 <= doc_id < 165
        n, data = len(split_words(text)), (text or "").encode()
        assert tuple(words[doc_id])[1:] == (n, n * copied, digest("" if copied else " ".join(split_words(text))))
        assert tuple(strings[doc_id])[1:] == (len(data), len(data) * later, int(later), sha256(b"" if later else data).hexdigest())


def test_leaks_secrets_and_personal_data(spark, folder, rows):
    leak = jobs.find_benchmark_leaks(spark, folder).collect()
    assert [(r["doc_id"], rows[r["doc_id"]][1][r["start"] : r["end"]]) for r in leak] == [(165, LEAK)]
    secrets, private = by_id(jobs.scan_document_secrets(spark, folder)), by_id(jobs.find_document_personal_data(spark, folder))
    patterns = {"email": r"jo@site\.example", "ip": r"10\.0\.0\.1", "phone": r"\+49 30 1234567"}
    for doc_id, text, *_ in rows:
        spans = [f"assign:{m.start()}:{m.end()}" for m in re.finditer("password=hunter2222", text or "")]
        assert (secrets[doc_id]["n_assign"], secrets[doc_id]["base_sha256"]) == (len(spans), digest(",".join(spans)))
        places = sorted((m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text or ""))
        assert private[doc_id]["base_sha256"] == digest(",".join(f"{k}:{a}:{b}" for a, b, k in places))


def test_pipeline_keeps_clean_documents_once(spark, folder, rows):
    index = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r["slot"] for r in index) == list(range(len(index))) != []
    used = {i for r in index for i in r["doc_ids"]}
    clean = {r[0] for r in rows if len(split_words(r[1])) >= 50 and "##" not in r[1] and LEAK not in r[1]}
    # The mix repeats or leaves out documents to meet its targets; it takes none that an earlier stage dropped.
    assert used <= clean - set(range(160, 165)) and len(used) > len(clean) / 3


JOBS = [
    jobs.filter_page_urls, jobs.mix_document_sources, jobs.judge_document_quality, jobs.group_near_duplicates,
    jobs.find_benchmark_leaks, jobs.identify_document_languages, jobs.write_document_tokens, jobs.scan_document_secrets,
    jobs.find_document_personal_data, jobs.remove_repeated_passages, jobs.remove_repeated_bytes, corpus_pipeline.run,
]


def test_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in JOBS:
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
