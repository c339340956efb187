"""Quality cutoffs against exact binomial tails, and the verdicts that follow from them. All documents here are made up."""

from __future__ import annotations

import math
import random

from dispatchlens.llm.quality import CUTOFFS, ERROR_RATE, FALSE_REJECTION, fit_cutoffs, judge


def plain_cutoff(values, cuts, strata):
    """The strictest cutoff before the first whose false rejections can't be ruled out."""
    share, found = FALSE_REJECTION / len(CUTOFFS), None
    for cut in cuts:
        k, n = sum(v > cut for v in values), len(values)
        if sum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1)) > ERROR_RATE / len(CUTOFFS) / strata:
            break
        found = cut
    return found


def test_cutoffs_and_verdicts(spark):
    rng = random.Random(6)
    sizes = {"en": 1400, "fr": 60, None: 900}
    rows = [(lang, rng.expovariate(4), rng.betavariate(1, 30), rng.random() < 0.05) for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, *row) for i, row in enumerate(rows)]
    schema = f"doc_id long, lang string, {', '.join(f'{s} double' for s in CUTOFFS)}, base_failed boolean"
    signals = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(len(rows))] * 2, "doc_id long, quality int")
    good = [r for r in rows if r[0] % 10 and not r[4]]
    wanted = {lang: tuple(plain_cutoff([r[2 + j] for r in good if r[1] == lang], cuts, len(sizes)) for j, cuts in enumerate(CUTOFFS.values())) for lang in sizes}
    assert wanted["fr"] == (None, None) and None not in wanted["en"]
    cutoffs = fit_cutoffs(signals, labels)
    assert {r[0]: tuple(r)[1:] for r in cutoffs.collect()} == wanted
    beyond = lambda r: any(cut is not None and value > cut for value, cut in zip(r[2:4], wanted[r[1]], strict=True))
    assert {r.doc_id: r.kept for r in judge(signals, cutoffs).collect()} == {r[0]: not r[4] and not beyond(r) for r in rows}
    unlabelled = fit_cutoffs(signals, labels.limit(0))
    assert unlabelled.count() == 0 and judge(signals, unlabelled).where("kept = base_failed").count() == 0
