import math
from collections import defaultdict
from shelfcast.plans.bundles import bundle_cross_validation


def test_models_beat_the_mean_label(spark, sf001, out_dir):
    rows = bundle_cross_validation(spark, sf001, out_dir=out_dir, rounds=60).collect()
    errors = defaultdict(list)
    for r in rows:
        assert r.n_train > 0 and r.n_valid > 0 and math.isfinite(r.error)
        errors[r.dataset, r.method].append((r.error, r.baseline_error))
    assert {m for _, m in errors} >= {"sales", "classify", "regress", "mean"}
    for (_, method), pairs in errors.items():
        model, constant = (sum(p) / len(pairs) for p in zip(*pairs))
        if method == "mean":
            assert model == constant
        elif method != "sales":
            assert model < constant
    reported = {r.dataset for r in spark.read.json(f"{out_dir}/not_validated").collect()}
    paths = {r.path.rsplit("/", 1)[0] for r in spark.read.parquet(f"{sf001}/bundle_files.parquet").select("path").collect()}
    assert reported | {d for d, _ in errors} == paths and not reported & {d for d, _ in errors}
