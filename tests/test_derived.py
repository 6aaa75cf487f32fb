"""Jobs without an SQL statement, checked against brute force or exact
answers: near copies, alias groups, export-line parsing, approximations
and the models."""

import collections
import csv
import io
import os
import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hiresight import runtime
from hiresight.operators import feed, near_duplicates, sketches
from hiresight.operators.aliases import alias_groups
from hiresight.operators.export_lines import parse_export_lines
from hiresight.operators.models import remote_flag_model, salary_estimate_model
from hiresight.operators.near_duplicates import near_duplicate_pairs
from hiresight.plans import batch, models


def _shingles(text):
    words = text.lower().split()
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else None


def test_near_duplicates_against_brute_force(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "job_postings.parquet"), columns=["job_id", "description"])
    docs = {}
    for jid, text in zip(table["job_id"].to_pylist(), table["description"].to_pylist()):
        if text is not None and jid not in docs:
            s = _shingles(text)
            if s:
                docs[jid] = s
    index = collections.defaultdict(set)
    for jid, s in docs.items():
        for sh in s:
            index[sh].add(jid)
    candidates = set()
    for ids in index.values():
        if len(ids) > 1:
            ordered = sorted(ids)
            candidates.update((a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:])
    truth = {}
    for a, b in candidates:
        inter = len(docs[a] & docs[b])
        sim = inter / (len(docs[a]) + len(docs[b]) - inter)
        if sim >= 0.8:
            truth[(a, b)] = sim
    got = {(r[0], r[1]): r[2] for r in batch.near_duplicate_postings(spark, sf001).collect()}
    assert truth, "the table should hold near copies"
    assert all(k in truth and abs(v - truth[k]) < 1e-12 for k, v in got.items())
    assert len(got) >= 0.95 * len(truth)


def test_near_duplicates_small(spark):
    # Made-up descriptions: 1 and 2 differ by one trailing word, 3 is unrelated.
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(1, base), (2, base + " extra"), (3, " ".join(f"z{i}" for i in range(60))), (1, base), (4, "too short")]
    df = spark.createDataFrame(rows, "job_id bigint, description string")
    got = [tuple(r) for r in near_duplicate_pairs(df).collect()]
    assert got == [(1, 2, 56 / 57)]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, link in edges:
        a, b = find(("n", name)), find(("l", link))
        if a != b:
            parent[a] = b
    groups = collections.defaultdict(set)
    for node in list(parent):
        if node[0] == "n":
            groups[find(node)].add(node[1])
    out = {}
    for names in groups.values():
        for n in names:
            out[n] = (min(names), len(names))
    return out


def test_alias_groups_against_union_find(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet"))
    postings = feed.parse_postings(records).select("companyName", "companyUrl").collect()
    edges = set()
    for name, url in postings:
        if name is None or url is None:
            continue
        n, link = name.strip().lower(), url.lower().split("?", 1)[0]
        if n and link:
            edges.add((n, link))
    expected = _union_find(edges)
    got = {r[0]: (r[1], r[2]) for r in alias_groups(feed.parse_postings(records)).collect()}
    assert got == expected


def test_alias_chain(spark):
    # Made-up names chained through shared and unshared company pages.
    rows = [("B Corp", "u1?x=1"), ("b corp ", "u2"), ("A Co", "u2"), ("C", "u3"), ("D", None), ("", "u4")]
    df = spark.createDataFrame(rows, "companyName string, companyUrl string")
    got = sorted(map(tuple, alias_groups(df).collect()))
    assert got == [("a co", "a co", 2), ("b corp", "a co", 2), ("c", "c", 1)]


def _python_csv(path):
    table = pq.read_table(path).to_pandas()
    accepted, rejected = [], 0
    for f, g in table.groupby("file"):
        g = g.sort_values("line_no")
        lines = [v[:-1] if v.endswith("\r") else v for v in g.value]
        numbers = list(g.line_no)
        reader = csv.reader(io.StringIO("\n".join(lines)))
        prev, header = 0, True
        for rec in reader:
            start, prev = prev + 1, reader.line_num
            if not rec:
                continue
            if header:
                header = False
                continue
            if len(rec) == 6:
                c0 = int(rec[0]) if rec[0].lstrip("+-").isdigit() else None
                accepted.append((f, numbers[start - 1], c0, *[x if x != "" else None for x in rec[1:]]))
            else:
                rejected += 1
    return accepted, rejected


def test_export_lines_match_python_csv(spark, odd):
    path = os.path.join(odd, "posting_lines.parquet")
    expected, rejected = _python_csv(path)
    rows, rejects = parse_export_lines(spark.read.parquet(path))
    assert collections.Counter(map(tuple, rows.collect())) == collections.Counter(expected)
    assert rejects.count() == rejected


def test_export_lines_small_chunks(spark):
    # Made-up export: a quoted line break across a chunk edge, a blank line,
    # a short row, an unquoted extra comma and an almost empty row.
    lines = [",Category,Workplace,Location,Department,Type", '1,Dev,Remote,"Oslo,', ' Norway",IT,Full',
             "", "2,HR,Hybrid", "3,Ops,On-site,Rome,Sales,Part,extra", "57,,,,,", '4,"Say ""hi""",,x,y,z']
    df = spark.createDataFrame([("f.csv", i + 1, v) for i, v in enumerate(lines)], "file string, line_no bigint, value string")
    from hiresight.operators import export_lines
    rows, rejected = export_lines.parse_export_lines(df.repartition(3))
    got = sorted(map(tuple, rows.collect()))
    assert got == [("f.csv", 2, 1, "Dev", "Remote", "Oslo,\n Norway", "IT", "Full"),
                   ("f.csv", 7, 57, None, None, None, None, None),
                   ("f.csv", 8, 4, 'Say "hi"', None, "x", "y", "z")]
    assert sorted(r[1] for r in rejected.collect()) == [5, 6]


def test_approx_distinct_locations_within_two_percent(spark, sf001):
    est = batch.approx_distinct_locations(spark, sf001).collect()[0][0]
    exact = batch.location_catalog_global(spark, sf001).where("location is not null").count()
    exact_all = (batch.distinct_locations(spark, sf001).unionByName(
        batch.location_catalog_global(spark, sf001)).where("location is not null").distinct().count())
    assert exact <= exact_all
    assert abs(est - exact_all) <= 0.02 * exact_all


def test_approx_salary_quantiles_rank_error(spark, sf001):
    out = {r[0]: r[1] for r in batch.approx_salary_quantiles(spark, sf001).collect()}
    from hiresight.operators.salary import yearly_salary
    values = sorted(r[0] for r in yearly_salary(spark.read.parquet(os.path.join(sf001, "job_postings.parquet"))).collect())
    n = len(values)
    assert sorted(out) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for q, v in out.items():
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_keywords_match_exact(spark, sf001):
    approx = batch.approx_top_keywords(spark, sf001).collect()
    exact = batch.top_keywords(spark, sf001).collect()
    assert [(r[0], r[1]) for r in approx] == [(r[1], float(r[2])) for r in exact]


def test_approx_top_words_stay_in_their_bound(spark):
    # Made-up words: three frequent ones among many more rare ones than are tracked.
    words = spark.range(60_000).select(F.when(F.col("id") % 10 < 6, F.concat(F.lit("top"), (F.col("id") % 3).cast("string")))
                                       .otherwise(F.col("id").cast("string")).alias("word"))
    exact = dict(words.groupBy("word").count().orderBy(F.desc("count")).limit(3).collect())
    got = dict(sketches.top_words(words, 3, 2048).collect())
    assert set(got) == set(exact) and all(abs(got[w] - n) <= 3.5 / 2048 * 60_000 for w, n in exact.items())


def test_rescrape_changes_counts_a_missing_salary(spark):
    # Made-up scrapes of one job whose salary appears later, and of one that stays as it is.
    rows = [("http://x/1", "Cook", None, 1), ("HTTP://X/1", "Cook", "$10", 2), ("http://x/2", "Cook", None, 1), ("http://x/2", "Cook", None, 2)]
    df = spark.createDataFrame(rows, "jobUrl string, title string, salary string, offset bigint").selectExpr(
        "*", "timestamp_seconds(offset) AS timestamp", "0 AS partition", "0 AS position")
    got = feed.rescrape_changes(df).collect()
    assert [(r["joburl"], r["salaries"], r["first_salary"], r["latest_salary"]) for r in got] == [("http://x/1", 2, None, "$10")]


def _made_up_postings(spark, n=600, seed=3):
    # Made-up postings with a planted signal: remote jobs say so, seniority sets pay.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        is_remote = rnd.random() < 0.5
        senior = rnd.random() < 0.5
        words = " ".join(rnd.choice(["data", "team", "build", "care", "sales", "ops"]) for _ in range(30))
        title = ("Senior " if senior else "Junior ") + rnd.choice(["Analyst", "Engineer", "Nurse"])
        desc = words + (" fully remote work from home" if is_remote else " on site in the office")
        pay = (150000 if senior else 50000) * (1 + rnd.uniform(-0.05, 0.05))
        rows.append((i, title, desc, "1.0" if is_remote else "0.0", f"{pay:.1f}", None, f"{pay:.1f}",
                     "YEARLY", "Oslo", "Mid-Senior level" if senior else "Entry level", "python sql", "EUR"))
    for i in range(5):  # misread salaries, which must not bend the fit
        rows.append((n + i, "Senior Nurse", "care", "0.0", "900000000.0", None, "900000000.0", "YEARLY",
                     "Oslo", "Entry level", "python sql", "EUR"))
    schema = ("job_id bigint, title string, description string, remote_allowed string, max_salary string, "
              "med_salary string, min_salary string, pay_period string, location string, "
              "formatted_experience_level string, skills_desc string, currency string")
    return spark.createDataFrame(rows, schema)


def test_remote_model_held_out_accuracy(spark):
    scored = remote_flag_model(_made_up_postings(spark), reg_param=0.01)
    test = scored.where("split = 'test'")
    acc = test.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]
    assert test.count() > 50 and acc >= 0.9


def test_salary_model_held_out_error(spark):
    scored = salary_estimate_model(_made_up_postings(spark), reg_param=0.01)
    test = scored.where("split = 'test' and yearly_salary < 1e6")
    err = test.select(F.avg(F.abs(F.col("predicted_salary") / F.col("yearly_salary") - 1))).collect()[0][0]
    assert test.count() > 50 and err < 0.15


def test_topic_clusters_cover_every_description(spark, sf0001):
    out = models.posting_topic_clusters(spark, sf0001, k=4)
    main = spark.read.parquet(os.path.join(sf0001, "job_postings.parquet"))
    expected = main.where("description is not null and description != ''").select("job_id").distinct().count()
    assert out.where("source = 'job_postings'").count() == expected
    assert out.select("cluster").distinct().count() <= 4


def test_export_lines_unclosed_quote_is_quarantined_line_by_line(spark):
    # Made-up export whose fourth line opens a quote that is never closed.
    lines = [",Category,Workplace,Location,Department,Type", "1,Dev,Remote,Oslo,IT,Full",
             "2,HR,Hybrid,Rome,Sales,Part", '3,"Ops,On-site,Rome,Sales,Part', "4,QA,Remote,Oslo,IT,Full",
             "5,QA,Remote,Oslo,IT,Full"]
    df = spark.createDataFrame([("g.csv", i + 1, v) for i, v in enumerate(lines)], "file string, line_no bigint, value string")
    from hiresight.operators import export_lines
    rows, rejected = export_lines.parse_export_lines(df)
    assert sorted(r[1] for r in rows.collect()) == [2, 3]
    assert sorted((r[1], r[2]) for r in rejected.collect()) == [(4, lines[3]), (5, lines[4]), (6, lines[5])]


def test_near_duplicates_identical_texts_pair_once_each(spark):
    # Made-up descriptions: three ids share one text, one id is a near copy of it.
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(10, base), (11, base), (12, base), (13, base + " extra"), (14, "short text only")]
    df = spark.createDataFrame(rows, "job_id bigint, description string")
    got = sorted(tuple(r) for r in near_duplicate_pairs(df).collect())
    near = 56 / 57
    assert got == [(10, 11, 1.0), (10, 12, 1.0), (10, 13, near), (11, 12, 1.0), (11, 13, near), (12, 13, near)]


def test_near_duplicates_write_less_than_their_texts(spark, monkeypatch):
    # Made-up descriptions of random words, without near copies but for the last two.
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(400))) for i in range(300)]
    rows += [(300, rows[7][1] + " extra")]
    written = []

    def stored(df, name):
        table = runtime.stored(df, name)
        written.extend(os.path.getsize(urlparse(file).path) for file in table.inputFiles())
        return table

    monkeypatch.setattr(near_duplicates, "stored", stored)
    got = near_duplicate_pairs(spark.createDataFrame(rows, "job_id bigint, description string")).collect()
    assert [tuple(r) for r in got] == [(7, 300, 396 / 397)]
    assert sum(written) < sum(len(text) for _, text in rows) / 4


def test_near_duplicates_take_one_text_for_each_id(spark):
    # Made-up descriptions: the rows of id 1 hold two texts, of which one counts.
    a, b = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    df = spark.createDataFrame([(1, a), (1, b), (2, a + " extra"), (3, b + " extra")], "job_id bigint, description string")
    assert [tuple(r) for r in near_duplicate_pairs(df).collect()] in ([(1, 2, 56 / 57)], [(1, 3, 56 / 57)])


def test_alias_groups_long_chain(spark):
    # Made-up chain of 300 names linked pairwise through 299 pages.
    rows = [(f"n{i:03d}", f"p{i}") for i in range(299)] + [(f"n{i + 1:03d}", f"p{i}") for i in range(299)]
    df = spark.createDataFrame(rows, "companyName string, companyUrl string")
    got = alias_groups(df).collect()
    assert len(got) == 300 and {(r[1], r[2]) for r in got} == {("n000", 300)}
