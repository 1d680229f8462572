"""Command line: run one job over a folder of landed tables and write its result as Parquet.

    python -m patronage.cli JOB --tables DIR --out DIR [--param name=value ...]

Date parameters take ISO dates; other values are parsed as numbers when they look like
numbers. Model-fitting jobs save their models under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import re

from patronage.plans import (
    accounts,
    churn,
    cohorts,
    drift,
    forecasts,
    lifetime_value,
    market_response,
    measure_store,
    next_purchase,
    profiles,
    reports,
    returns,
    segmentation,
    window_classifiers,
)
from patronage.session import build_session, staged

JOBS = {
    "rfm_segmentation": segmentation.rfm_segmentation,
    "rfm_segment_counts": segmentation.rfm_segment_counts,
    "rfm_score_profile": segmentation.rfm_score_profile,
    "rfm_cluster_profile": segmentation.rfm_cluster_profile,
    "export_segment_files": segmentation.export_segment_files,
    "customer_rfm_measures": reports.customer_rfm_measures,
    "country_rfm_summary": reports.country_rfm_summary,
    "monthly_customer_activity": reports.monthly_customer_activity,
    "country_revenue_top": reports.country_revenue_top,
    "validate_invoice_lines": reports.validate_invoice_lines,
    "active_projects": accounts.active_projects,
    "account_project_revenue": accounts.account_project_revenue,
    "lifetime_value_tiers": lifetime_value.lifetime_value_tiers,
    "ltv_tier_classifier": lifetime_value.ltv_tier_classifier,
    "ltv_tier_statistics": lifetime_value.ltv_tier_statistics,
    "next_purchase_features": next_purchase.next_purchase_features,
    "next_purchase_classifier": window_classifiers.next_purchase_classifier,
    "customer_value_profile": profiles.customer_value_profile,
    "churn_profile": churn.churn_profile,
    "subscriber_features": churn.subscriber_features,
    "churn_scores": churn.churn_scores,
    "churn_predict_new": churn.churn_predict_new,
    "churn_glm": churn.churn_glm,
    "market_response_breakdowns": market_response.market_response_breakdowns,
    "offer_uplift": market_response.offer_uplift_job,
    "response_model_uptick": market_response.response_model_uptick,
    "segment_offer_uplift": market_response.segment_offer_uplift,
    "offer_recommendations": market_response.offer_recommendations,
    "campaign_targeting_curve": market_response.campaign_targeting_curve,
    "new_subscriber_drift": drift.new_subscriber_drift,
    "returns_matched_to_sales": returns.returns_matched_to_sales,
    "churn_accuracy": churn.churn_accuracy,
    "subscriber_survival": churn.subscriber_survival,
    "cohort_retention": cohorts.cohort_retention,
    "segment_migration": cohorts.segment_migration,
    "customer_churn_from_lines": cohorts.customer_churn_from_lines,
    "next_purchase_forecast": forecasts.next_purchase_forecast,
    "next_purchase_backtest": forecasts.next_purchase_backtest,
    "ltv_tier_forecast": forecasts.ltv_tier_forecast,
    "customer_measures_upsert": measure_store.customer_measures_upsert,
}


def _value(text: str):
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return dt.datetime.fromisoformat(text)
    if re.fullmatch(r"[+-]?\d+", text):
        return int(text)
    if re.fullmatch(r"[+-]?\d*\.\d+", text):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder for the result table")
    parser.add_argument("--param", action="append", default=[], help="name=value job parameter")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"patronage-{args.job}", args.master)
    kwargs = {k: _value(v) for k, v in params.items()}
    if args.job == "validate_invoice_lines":
        reports.write_validated_lines(
            reports.validate_invoice_lines(spark, args.tables), f"{args.out}/clean", f"{args.out}/quarantine"
        )
        return
    if args.job == "ltv_tier_classifier":
        tiers = lifetime_value.lifetime_value_tiers(spark, args.tables, **kwargs)
        scored, accuracy = lifetime_value.ltv_tier_classifier_of(tiers, model_path=f"{args.out}/model")
        scored.write.mode("errorifexists").parquet(f"{args.out}/predictions")
        accuracy.write.mode("errorifexists").parquet(f"{args.out}/accuracy")
        return
    parts = None  # tables of the jobs that give several
    if args.job == "churn_scores":
        scores = churn.churn_scores(spark, args.tables).transform(staged)
        model = churn.churn_model(spark, args.tables)  # the one just fitted
        parts = {
            "scores": scores,
            "accuracy": churn.accuracy_of(scores),
            "importance": churn.importance_of(model, spark),
            "glm": churn.churn_glm(spark, args.tables),
        }
    if args.job == "churn_profile":
        parts = {"rates": churn.churn_profile(spark, args.tables), "roles": churn.subscriber_column_roles(spark, args.tables)}
    if args.job == "response_model_uptick":
        uptick = market_response.response_model_uptick(spark, args.tables)
        parts = {"uptick": uptick, "probabilities": market_response.conversion_probability_scores(spark, args.tables)}
    if parts:
        for name, table in parts.items():
            table.write.mode("errorifexists").parquet(f"{args.out}/{name}")
        return
    if args.job == "next_purchase_classifier":
        kwargs.setdefault("model_path", f"{args.out}/model")
    result = JOBS[args.job](spark, args.tables, **kwargs)
    result.write.mode("errorifexists").parquet(args.out if args.job != "next_purchase_classifier" else f"{args.out}/scores")


if __name__ == "__main__":
    main()
