"""Block or allow addresses by rules and by the words in their names.

Host and path names are often words written together ("cheappills"). Each name
is split into the most likely words under a unigram model (Viterbi search), with
word counts taken from the pages themselves. A multinomial naive Bayes model,
trained on labelled names, then weighs the words of host and path. Explicit
rules come first: a rule names a domain and the start of a path, and the longest
one that fits decides.

Counts, splitting and weighing run once per distinct name, however many pages
share it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import prepare, tidy
from mixcast.session import cut_lineage



def naive_bayes(names: DataFrame) -> DataFrame:
    """Log-odds of being blocked (``word``, ``odds``) for every word of the labelled names, with add-one smoothing.

    ``names`` has ``name``, its words separated by spaces, and ``blocked``.
    """
    words = names.select(F.explode(F.regexp_extract_all(F.lower("name"), F.lit("[a-z]+"), F.lit(0))).alias("word"), "blocked")
    counts = cut_lineage(words.groupBy("word").agg(F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good")))
    n, bad, good = counts.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    odds = F.log((F.col("bad") + 1) / F.lit(float(bad + n))) - F.log((F.col("good") + 1) / F.lit(float(good + n)))
    return counts.select("word", odds.alias("odds"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        domain, start = text.split("/", 1)
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word of ASCII letters occurs in ``text``, outside of tags; (``word``, ``n``)."""
    tag, letters = re.compile(rb"<[^>]*>"), re.compile(rb"[a-z]+")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"].dropna():
                found.update(letters.findall(tag.sub(b" ", text.encode("utf-8", "replace").lower())))
            kept = [(w.decode(), n) for w, n in found.items()]
            if kept:
                yield pd.DataFrame(kept, columns=["word", "n"])

    prepare(texts.sparkSession)
    return texts.mapInPandas(tidy(count), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def best_split(name: str, words: dict[tuple[int, int], float], total: float) -> list[str]:
    """The most likely split of ``name``; ``words`` has the counts of its parts by (start, length).

    Letters that no known word covers stand alone, each at the price of a word
    ten times rarer than the rarest.
    """
    unknown = -math.log(10 * total)
    ending: dict[int, list[tuple[int, int]]] = {}
    for (start, size), n in words.items():
        ending.setdefault(start + size, []).append((start, n))
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] + unknown, end - 1)]
        options += [(best[start][0] + math.log(n / total), start) for start, n in ending.get(end, ())]
        best.append(max(options))
    parts, end = [], len(name)
    while end:
        parts.append(name[best[end][1] : end])
        end = best[end][1]
    return parts[::-1]


def name_scores(names: DataFrame, counts: DataFrame, odds: DataFrame) -> DataFrame:
    """Log-odds of every distinct ``name``: its words' sum. Names without any known word are left out.

    Only the parts that occur in a name are looked up, so the word counts are
    joined, not sent to every task. Words of the labelled names are known even
    if no page has them.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = max(1, total // 10_000)
    known = odds.select("word", F.lit(common).cast("long").alias("n"), "odds")
    counts = counts.withColumn("odds", F.lit(0.0)).unionByName(known).groupBy("word").agg(F.sum("n").alias("n"), F.sum("odds").alias("odds"))
    total += common * odds.count()
    starts = F.sequence(F.lit(1), F.length("name"))
    sizes = F.sequence(F.lit(1), F.length("name") - F.col("start") + 1)
    parts = names.distinct().select("name", F.explode(starts).alias("start")).select("name", "start", F.explode(sizes).alias("size"))
    found = parts.withColumn("word", F.substring("name", F.col("start"), F.col("size"))).join(counts, "word")
    listed = found.groupBy("name").agg(F.collect_list(F.struct("start", "size", "n", "odds")).alias("parts"))

    @F.pandas_udf("double")
    def weigh(column: pd.Series, parts: pd.Series) -> pd.Series:
        out = []
        for name, known in zip(column, parts):
            words = {(p["start"] - 1, p["size"]): p["n"] for p in known}
            weights = {name[p["start"] - 1 : p["start"] - 1 + p["size"]]: p["odds"] for p in known}
            out.append(sum(weights.get(w, 0.0) for w in best_split(name, words, total)))
        return pd.Series(out, dtype=float)

    return listed.select("name", weigh("name", "parts").alias("odds")).where("odds != 0")


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """Verdict for rows with ``page_id``, ``url`` and ``html``.

    ``labelled`` has names of sites to learn from, see ``naive_bayes``. Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. An
    address that no rule fits is blocked if its words speak for it; one without
    known words, an empty or a null one is allowed.
    """
    host, path = host_and_path(F.col("url"))
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    names = F.regexp_extract_all(F.concat_ws("/", "host", F.lower("path")), F.lit("[a-z]+"), F.lit(0))
    prepare(pages.sparkSession)
    odds = cut_lineage(naive_bayes(labelled))
    counts = cut_lineage(word_counts(pages.select(F.col("html").cast("string").alias("text"))))
    addresses = urls.select("host", "path").distinct().withColumn("names", F.array_distinct(names))
    exploded = addresses.select("host", "path", F.explode("names").alias("name"))
    weighed = cut_lineage(name_scores(exploded.select("name"), counts, odds))
    scored = exploded.join(weighed, "name").groupBy("host", "path").agg(F.sum("odds").alias("odds"))
    blocked = cut_lineage(scored.where("odds > 0").select(F.col("host").alias("h"), F.col("path").alias("p")))
    judged = urls.join(blocked, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left")
    other = F.when(F.col("h").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(decided, other).alias("verdict"))
