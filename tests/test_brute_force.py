"""Queries without reference SQL, checked against pandas recomputations on the same data."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from basketry.plans import jobs, runs


def close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    wh = jobs.warehouse_for(spark, folder)
    clean = {k: v.toPandas() for k, v in jobs.clean_for(spark, folder).items()}
    raw = jobs.raw_for(spark, folder)
    return {
        "folder": folder,
        "fact": wh.fact_rows.toPandas(),
        "clean": clean,
        "raw_orders": raw.orders.toPandas(),
        "raw_items": raw.order_items.toPandas(),
        "raw": raw,
    }


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_describe_numeric(spark, ctx):
    got = {r["column_name"]: r for r in rows(jobs.describe_numeric_job(spark, ctx["folder"]))}
    pdf = ctx["raw_orders"]
    for col in ("customer_id", "total_amount"):
        v = pdf[col].dropna().astype(float)
        r = got[col]
        assert r["count"] == len(v)
        assert close(r["mean"], v.mean()) and close(r["min"], v.min()) and close(r["max"], v.max())
        assert close(r["std"], v.std(ddof=1) if len(v) > 1 else None)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert close(r[name], np.quantile(v, p))


def test_describe_categorical(spark, ctx):
    got = {r["column_name"]: r for r in rows(jobs.describe_categorical_job(spark, ctx["folder"]))}
    pdf = ctx["raw_orders"]
    for col in ("order_id", "city", "state", "payment_method", "order_status"):
        v = pdf[col].dropna()
        counts = v.value_counts()
        top = min(counts[counts == counts.max()].index) if len(counts) else None
        r = got[col]
        assert (r["count"], r["unique"], r["top"]) == (len(v), v.nunique(), top)
        assert r["freq"] == (counts.max() if len(counts) else None)


def test_correlation_matrix(spark, ctx):
    pdf = ctx["raw_orders"][["customer_id", "total_amount"]].astype(float)
    exp = pdf.corr(min_periods=2)
    for r in rows(jobs.correlation_matrix_job(spark, ctx["folder"])):
        assert close(r["corr"], exp.loc[r["col_a"], r["col_b"]])


def test_histogram(spark, ctx):
    v = ctx["raw_orders"]["total_amount"].dropna().astype(float).to_numpy()
    lo, hi = v.min(), v.max()
    width = (hi - lo) / 20
    bins = np.ones(len(v), dtype=int) if hi == lo else np.clip(np.ceil((v - lo) / width), 1, 20).astype(int)
    exp = {b: int((bins == b).sum()) for b in range(1, 21)}
    got = {r["bin"]: r["count"] for r in rows(jobs.histogram_job(spark, ctx["folder"]))}
    assert got == exp


def test_value_counts_top(spark, ctx):
    s = ctx["raw_orders"]["payment_method"]
    counts = s.value_counts(dropna=False)
    # Largest count first, then value ascending with null last.
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], not isinstance(kv[0], str), kv[0] if isinstance(kv[0], str) else ""))[:10]
    exp = [(k if isinstance(k, str) else None, n) for k, n in ordered]
    got = [(r["value"], r["count"]) for r in rows(jobs.value_counts_top_job(spark, ctx["folder"]))]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0] is None, kv[0] or "")) == exp


def test_duplicate_counts(spark, ctx):
    got = {r["table_name"]: r for r in rows(jobs.duplicate_counts_job(spark, ctx["folder"]))}
    for name, pdf, keys in (
        ("raw_orders", ctx["raw_orders"], ["order_id"]),
        ("raw_order_items", ctx["raw_items"], ["order_id", "product_id"]),
    ):
        full = pdf.astype(str).duplicated(keep=False).sum()
        by_key = pdf[keys].astype(str).duplicated(keep=False).sum()
        assert (got[name]["full_row_duplicates"], got[name]["key_duplicates"]) == (full, by_key)


def test_column_profile(spark, ctx):
    pdf = ctx["raw_orders"]
    for r in rows(jobs.column_profile_job(spark, ctx["folder"])):
        non_null = int(pdf[r["column_name"]].notna().sum())
        assert r["non_null"] == non_null
        assert abs(float(r["null_pct"]) - 100 * (len(pdf) - non_null) / len(pdf)) <= 0.005 + 1e-9


def test_most_active_state(spark, ctx):
    o = ctx["clean"]["orders"]
    o = o[pd.to_datetime(o["order_date"]).dt.year == 2025]
    per = o.groupby("state", dropna=False).agg(orders=("order_id", "size"), revenue=("total_amount", lambda x: sum(float(v) for v in x if v is not None)))
    per = per.reset_index()
    by_orders = set(per.sort_values(["orders", "state"], ascending=[False, True]).head(10)["state"])
    by_rev = set(per.sort_values(["revenue", "state"], ascending=[False, True]).head(10)["state"])
    both = per[per["state"].isin(by_orders & by_rev)].sort_values(["revenue", "orders", "state"], ascending=[False, False, True])
    got = rows(jobs.most_active_state_job(spark, ctx["folder"]))
    if both.empty:
        assert got == []
    else:
        assert got[0]["state"] == both.iloc[0]["state"] and got[0]["orders"] == both.iloc[0]["orders"]


def test_top_lists(spark, ctx):
    lines, products, orders = ctx["clean"]["order_items"], ctx["clean"]["products"], ctx["clean"]["orders"]
    units = lines.groupby("product_id", dropna=False)["quantity"].sum(min_count=1).reset_index()
    units = units.sort_values(["quantity", "product_id"], ascending=[False, True], na_position="last")
    got = rows(jobs.top_product_by_units_job(spark, ctx["folder"]))
    assert got[0]["product_id"] == units.iloc[0]["product_id"] and got[0]["units"] == units.iloc[0]["quantity"]

    counts = orders.groupby("customer_id").size().reset_index(name="n").sort_values(["n", "customer_id"], ascending=[False, True])
    got = [(r["customer_id"], r["orders"]) for r in rows(jobs.top_customers_by_orders_job(spark, ctx["folder"]))]
    assert got == list(zip(counts["customer_id"].head(10), counts["n"].head(10)))

    joined = lines.merge(products[["product_id", "brand"]], on="product_id")
    joined["net"] = joined["net_amount"].astype(float)
    rev = joined.groupby(["product_id", "brand"])["net"].sum().reset_index().sort_values(["net", "product_id"], ascending=[False, True])
    got = [(r["product_id"], float(r["revenue"])) for r in rows(jobs.top_products_by_revenue_job(spark, ctx["folder"]))]
    assert [g[0] for g in got] == list(rev["product_id"].head(10))


def test_orphans_and_flat_lines(spark, ctx):
    lines, products, orders = ctx["clean"]["order_items"], ctx["clean"]["products"], ctx["clean"]["orders"]
    kept = lines[lines["product_id"].isin(products["product_id"]) & lines["order_id"].isin(orders["order_id"])]
    got = {(r["order_id"], r["product_id"]) for r in rows(jobs.drop_orphan_lines_job(spark, ctx["folder"]))}
    assert got == set(zip(kept["order_id"], kept["product_id"]))
    flat = {(r["order_id"], r["product_id"]) for r in rows(jobs.flat_order_lines_job(spark, ctx["folder"]))}
    assert flat == got


def test_dimensions_and_checks(spark, ctx):
    orders, fact = ctx["clean"]["orders"], ctx["fact"]
    loc = rows(jobs.dim_location_load_job(spark, ctx["folder"]))
    pairs = orders.dropna(subset=["city", "state"])[["city", "state"]].drop_duplicates()
    assert {(r["city"], r["state"]) for r in loc} == set(map(tuple, pairs.to_numpy()))
    ids = [r["location_id"] for r in loc]
    assert len(set(ids)) == len(ids) and min(ids) >= 1
    pay = rows(jobs.dim_payment_load_job(spark, ctx["folder"]))
    assert {r["payment_method"] for r in pay} == set(orders["payment_method"].dropna())
    checks = {r["check_name"]: (r["value"], r["passed"]) for r in rows(jobs.post_load_checks_job(spark, ctx["folder"]))}
    assert checks["rows_fact"] == (len(fact), True)
    assert checks["distinct_orders"][0] == fact["order_id"].nunique()
    assert checks["duplicate_keys"] == (0, True) and checks["orphans_customer"] == (0, True)
    orphans = {r["dimension_key"]: r["orphans"] for r in rows(jobs.orphan_report_job(spark, ctx["folder"]))}
    assert orphans == {k: 0 for k in ("customer_id", "product_id", "location", "payment_method", "order_status", "order_date")}


def test_schema_catalog(spark, ctx):
    cat = rows(jobs.schema_catalog_job(spark, ctx["folder"]))
    fact_cols = [r for r in cat if r["table_name"] == "fact_orders"]
    assert [r["column_name"] for r in sorted(fact_cols, key=lambda r: r["position"])][:3] == ["order_id", "customer_id", "product_id"]
    dated = [r for r in cat if r["min_date"] is not None]
    assert len(dated) == 1 and dated[0]["min_date"] == ctx["fact"]["order_date"].min()


def test_cohort_matrix_is_the_pivot_of_retention(spark, ctx):
    ret = jobs.cohort_retention_job(spark, ctx["folder"]).toPandas()
    later = ret[ret["month_number"] > 0]
    exp = later.pivot(index="cohort_month", columns="month_number", values="retention_rate")
    for r in rows(jobs.cohort_matrix_job(spark, ctx["folder"])):
        for m in range(1, 12):
            want = exp.loc[r["cohort_month"]].get(m) if m in exp.columns else None
            want = None if want is None or (isinstance(want, float) and math.isnan(want)) else want
            assert close(r[f"m{m}"], want)


def test_driver_changes_and_elasticity(spark, ctx):
    monthly = jobs.monthly_driver_metrics_job(spark, ctx["folder"]).toPandas().sort_values("year_month")
    ch = pd.DataFrame({"year_month": monthly["year_month"]})
    for out, src in (("revenue_pct", "total_revenue"), ("repeat_rate_pct", "repeat_rate"), ("aov_pct", "aov"), ("churn_rate_pct", "churn_rate")):
        cur = monthly[src].astype(float)
        prev = cur.shift(1)
        ch[out] = np.where(prev == 0, np.nan, 100 * (cur - prev) / prev)
    ch = ch.replace([np.inf, -np.inf], np.nan).dropna()
    got = jobs.driver_changes_job(spark, ctx["folder"]).toPandas().sort_values("year_month")
    assert list(got["year_month"]) == list(ch["year_month"])
    for col in ("revenue_pct", "repeat_rate_pct", "aov_pct", "churn_rate_pct"):
        assert all(close(a, b) for a, b in zip(got[col], ch[col]))
    el = {r["driver"]: r for r in rows(jobs.driver_elasticity_job(spark, ctx["folder"]))}
    defaults = {"repeat_rate": 1.2, "aov": 1.0, "churn_rate": 0.8}
    for driver, sign in (("repeat_rate", 1), ("aov", 1), ("churn_rate", -1)):
        x, y = ch[f"{driver}_pct"].to_numpy(), ch["revenue_pct"].to_numpy()
        if len(monthly) >= 3 and len(ch) >= 2 and np.var(x) > 0:
            assert el[driver]["fitted"] and close(el[driver]["coefficient"], sign * np.polyfit(x, y, 1)[0], 1e-6)
        else:
            assert not el[driver]["fitted"] and el[driver]["coefficient"] == defaults[driver]


def test_scenarios_and_alerts(spark, ctx):
    el = {r["driver"]: r["coefficient"] for r in rows(jobs.driver_elasticity_job(spark, ctx["folder"]))}
    kpi = rows(jobs.kpi_summary_job(spark, ctx["folder"]))[0]
    total, aov = float(kpi["total_revenue"]), float(kpi["avg_order_value"])
    for r in rows(jobs.scenario_scoring_job(spark, ctx["folder"])):
        coef = el.get(r["metric"], 1.0)
        uplift = r["delta_pct"] * coef
        assert close(r["uplift_pct"], uplift) and close(r["estimated_uplift"], round(total * uplift / 100, 2), 1e-2)
        assert close(r["new_total_revenue"], round(total + total * uplift / 100, 2), 1e-2)
        assert (r["new_aov"] is None) == (r["metric"] != "aov")
    alerts = {r["rule"]: (r["value"], r["triggered"]) for r in rows(jobs.alert_rules_job(spark, ctx["folder"]))}
    n_anom = jobs.revenue_anomalies_job(spark, ctx["folder"]).count()
    n_risk = jobs.high_risk_customers_job(spark, ctx["folder"]).count()
    assert alerts["revenue_anomaly"] == (float(n_anom), n_anom > 0)
    assert alerts["vip_churn_risk"] == (float(n_risk), n_risk > 5)
    per = ctx["fact"].groupby("customer_id")["order_id"].nunique()
    rate = 100.0 * (per >= 2).sum() / len(per)
    assert close(alerts["low_repeat_rate"][0], rate) and alerts["low_repeat_rate"][1] == (rate < 30)


def test_approximate_queries_stay_within_their_bounds(spark, ctx):
    fact = ctx["fact"].copy()
    fact["month"] = pd.to_datetime(fact["order_date"]).dt.to_period("M").dt.to_timestamp().dt.date
    exact = {}
    for grain, key in (("day", "order_date"), ("month", "month")):
        g = fact.groupby(key).agg(c=("customer_id", "nunique"), o=("order_id", "nunique"))
        exact.update({(grain, k): v for k, v in g.iterrows()})
    got = rows(jobs.approx_daily_active_customers_job(spark, ctx["folder"]))
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["grain"], r["period"])]
        assert abs(r["active_customers"] - e["c"]) <= 0.02 * e["c"] and abs(r["orders"] - e["o"]) <= 0.02 * e["o"]
    rev = fact.groupby("customer_id")["net_amount"].apply(lambda s: float(sum(s))).sort_values()
    n = len(rev)
    vals = rev.to_numpy()
    qs = [np.quantile(vals, p) for p in (0.25, 0.5, 0.75)]
    approx = {r["customer_id"]: r["tier"] for r in rows(jobs.approx_revenue_tiers_job(spark, ctx["folder"]))}
    names = ["Bronze", "Silver", "Gold", "Platinum"]
    band = max(1, math.ceil(0.01 * n))
    for cid, v in rev.items():
        exact_tier = names[sum(v > q for q in qs)]
        rank = int(np.searchsorted(vals, v))
        near = any(abs(rank - int(np.searchsorted(vals, q))) <= band for q in qs)
        assert approx[cid] == exact_tier or near


def test_sub_category_and_filtered_revenue(spark, ctx):
    fact, products = ctx["fact"], ctx["clean"]["products"]
    joined = fact.merge(products[["product_id", "category", "sub_category"]], on="product_id")
    joined["value"] = joined["total_amount"].astype(float)
    exp = joined.groupby("sub_category")["value"].sum()
    got = {r["sub_category"]: float(r["total_revenue"]) for r in rows(jobs.revenue_by_sub_category_job(spark, ctx["folder"]))}
    assert set(got) == set(exp.index) and all(close(got[k], exp[k], 1e-9) for k in got)
    some_city = fact["city"].mode().iloc[0]
    some_cat = joined["category"].mode().iloc[0]
    start, end = pd.Timestamp("2024-06-01").date(), pd.Timestamp("2025-05-31").date()
    sel = joined[(joined["order_date"] >= start) & (joined["order_date"] <= end) & (joined["city"] == some_city) & (joined["category"] == some_cat)]
    res = rows(jobs.filtered_revenue_report_job(spark, ctx["folder"], start=start, end=end, city=some_city, category=some_cat))
    if sel.empty:
        assert res == []
    else:
        assert len(res) == 1 and res[0]["orders"] == sel["order_id"].nunique()
        assert close(float(res[0]["revenue"]), sum(float(v) for v in sel["net_amount"]), 1e-9)


def test_paging_and_top_products(spark, ctx):
    ranked = jobs.customer_revenue_rank_job(spark, ctx["folder"]).toPandas()
    got = runs.page_results(spark, ctx["folder"], "customer_revenue_rank", limit=7, offset=5).toPandas()
    exp = ranked.sort_values(list(ranked.columns), na_position="first").iloc[5:12]
    assert list(got["customer_id"]) == list(exp["customer_id"])
    perf = jobs.product_performance_job(spark, ctx["folder"]).toPandas()
    for metric in ("total_orders", "units_sold", "total_revenue", "avg_order_value"):
        tops = jobs.top_products_job(spark, ctx["folder"], metric=metric, n=5).toPandas()
        p = perf.assign(m=perf[metric].astype(float)).sort_values(["m", "product_id"], ascending=[False, True], na_position="last")
        assert list(tops["product_id"]) == list(p["product_id"].head(5)) and list(tops["rank"]) == list(range(1, len(tops) + 1))


def test_run_all_reports_counts(spark, ctx):
    out = {r["report_name"]: r["rows"] for r in rows(runs.run_all_reports_job(spark, ctx["folder"]))}
    assert set(out) == set(runs.REPORTS)
    for name in ("daily_revenue", "rfm_segments", "cohort_retention"):
        assert out[name] == runs.REPORTS[name](spark, ctx["folder"]).count()


def test_insight_facts(spark, ctx):
    got = {(r["fact"], r["rank"]): r for r in rows(jobs.insight_facts_job(spark, ctx["folder"]))}
    fact = ctx["fact"]
    last = fact["order_date"].max()
    recent = fact[fact["order_date"] > last - pd.Timedelta(days=7)]
    assert close(got[("revenue_last_7_days", 1)]["value"], sum(float(v) for v in recent["net_amount"]), 1e-9)
    city_rev = fact.assign(v=fact["net_amount"].astype(float)).groupby("city")["v"].sum().reset_index()
    top = city_rev.sort_values(["v", "city"], ascending=[False, True]).iloc[0]
    assert got[("top_city", 1)]["label"] == top["city"]
