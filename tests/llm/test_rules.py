import random

from playmart.llm import jobs, rules
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_job_matches_sql,
    make_document,
    junk,
    prose,
    read,
    make_texts_df,
    write_data_folder,
)


def test_metrics_and_verdicts_match_reference_sql(spark, any_corpus):
    assert_job_matches_sql(spark, jobs.rule_verdicts, any_corpus)


def test_counts_overlapping_repeats_and_unusual_whitespace_exactly(spark, tmp_path):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "\n",
        "a\n",
        "\r",
        "\v",
        "\u00a0",
        "\x85",
        "#",
        "\U0001d49c.",
    ]
    docs = [
        make_document(doc_id, "".join(rng.choices(fragments, k=doc_id % 50)))
        for doc_id in range(400)
    ]
    assert_job_matches_sql(spark, jobs.rule_verdicts, write_data_folder(tmp_path, docs))


def test_standard_policy_agrees_with_quality_labels(spark, medium_dir):
    labels_by_id = {
        label["doc_id"]: label["quality"] for label in read(medium_dir, "labels")
    }
    labeled_rows = [
        row
        for row in jobs.rule_verdicts(spark, medium_dir).collect()
        if row.doc_id in labels_by_id
    ]
    matches = [
        row.kept == labels_by_id[row.doc_id]
        for row in labeled_rows
        if not row.base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches) > 0


def test_ablations_match_toggling_each_rule(spark):
    texts = [
        None,
        prose(0, 10),
        *map(prose, range(3)),
        *map(junk, range(6)),
        prose(9).replace(".", ""),
    ]
    rule_results_df = rules.rule_ledger(make_texts_df(spark, texts))
    docs = rule_results_df.collect()
    ablations = rules.compute_ablations(rule_results_df).collect()
    policies = {
        policy.version: policy
        for policy in (rules.BASE_POLICY, rules.STANDARD_POLICY, rules.STRICT_POLICY)
    }

    def get_passing_docs(rule_names):
        return {
            doc
            for doc in docs
            if not any(
                doc.failed_bits & rules.RULE_BITMASKS[name] for name in rule_names
            )
        }

    assert len(ablations) == len(policies) * len(rules.RULES) and any(
        row.n_changed for row in ablations
    )
    for row in ablations:
        rule_names = set(policies[row.policy_version].rules)
        changed_docs = get_passing_docs(rule_names) ^ get_passing_docs(
            rule_names ^ {row.rule}
        )
        expected = (
            len(docs) - len(get_passing_docs([row.rule])),
            len(get_passing_docs(rule_names)),
            len(changed_docs),
            sum(doc.n_words for doc in changed_docs),
        )
        assert row[2:] == (row.rule in rule_names, *expected)
    assert collect_sorted_rows(rules.compute_ablations(rule_results_df.limit(0))) == []


def test_ablation_job_kept_count_matches_verdicts(spark, odd_corpus):
    standard_policy_df = jobs.rule_ablations(spark, odd_corpus).filter(
        f"policy_version = {rules.STANDARD_POLICY.version}"
    )
    assert set(collect_sorted_rows(standard_policy_df, "n_kept")) == {
        (jobs.rule_verdicts(spark, odd_corpus).filter("kept").count(),)
    }


def test_verdict_filter_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, small_dir
):
    rule_results_df = rules.rule_ledger(jobs.read_table(spark, small_dir, "documents"))
    plan = get_executed_plan(rules.apply_policy(rule_results_df).filter("kept"))
    assert (
        plan.count("sort_array(") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )
