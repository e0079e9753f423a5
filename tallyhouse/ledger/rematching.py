"""Finding the document behind a journal that names none, or one that does not exist.

Such a journal causes two reconciliation breaks: a posting without a document, and a document that seems misposted or
not posted. Posting that document again would book it twice, so the two are paired up before anyone does.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.keys import UNASSIGNED, coalesce_unassigned
from tallyhouse.functions.money import round_money
from tallyhouse.functions.sql import case_when, literal, names
from tallyhouse.ledger.reconciliation import (
    DOCUMENT_KEY,
    POSTING_COLUMNS,
    SUBLEDGERS,
    aggregate_by_journal,
)
from tallyhouse.operators.frames import assign, stack, aggregate_by
from tallyhouse.operators.joins import count_rows_by, lookup, salted_lookup
from tallyhouse.operators.queues import Queue, match_fifo
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import LEDGER
from tallyhouse.sources.scratch import materialise

# The columns on which a journal and its document must match.
_MATCH_KEY = "struct(document_type, party_id, amount_gbp)"
_POSTING_KEY = "struct(journal_id, booked_as)"
_JOURNAL_KEY = "document_type, journal_id"
_MATCHED_DOCUMENT_COLUMNS = ("document_id", "document_date")


def describe_postings(ledger: DataFrame) -> DataFrame:
    """Return one row per journal and referenced document, with its earliest date, party and amount rounded to pence."""
    party_cases = " ".join(
        f"WHEN {literal(document_type)} THEN {subledger.party}"
        for document_type, subledger in SUBLEDGERS.items()
    )
    party_expr = f"max(nullif(CASE source_document_type {party_cases} END, {literal(UNASSIGNED)}))"
    postings_df = aggregate_by_journal(
        ledger,
        "min(journal_date) AS journal_date",
        f"{coalesce_unassigned(party_expr)} AS party_id",
    )
    amount_expr = f"cast({round_money('ledger_gbp')} AS decimal(38,4)) AS amount_gbp"
    return postings_df.selectExpr(
        *names(DOCUMENT_KEY), "journal_id", "journal_date", "party_id", amount_expr
    )


def describe_documents(*subledgers: DataFrame) -> DataFrame:
    """Union the documents of all ``subledgers``, which must follow the order of ``SUBLEDGERS``."""
    return stack(
        *(
            subledger_df.selectExpr(
                f"{literal(document_type)} AS document_type",
                f"{subledger.extract.id_column} AS document_id",
                f"{subledger.day} AS document_date",
                f"{subledger.party} AS party_id",
                f"cast({round_money(subledger.amount)} AS decimal(38,4)) AS amount_gbp",
            )
            for subledger_df, (document_type, subledger) in zip(
                subledgers, SUBLEDGERS.items(), strict=True
            )
        )
    )


JOURNAL_POSTINGS = Table(
    "journal_postings",
    describe_postings,
    [LEDGER.only(f"{POSTING_COLUMNS}, journal_date, customer_id, vendor_id")],
    key=f"{DOCUMENT_KEY}, journal_id",
    keep=Materialization.ALWAYS,
)

SUBLEDGER_DOCUMENTS = Table(
    "subledger_documents",
    describe_documents,
    [
        subledger.extract.only(
            f"{subledger.day}, {subledger.party}, {subledger.amount}"
        )
        for subledger in SUBLEDGERS.values()
    ],
    key=DOCUMENT_KEY,
    keep=Materialization.ALWAYS,
)


def find_stray_journals(postings: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the postings whose document reference, ``booked_as``, matches no existing document.

    ``document_id`` is filled in if the same journal references exactly one existing document of that type. Journals
    without a document reference share one id, so the join is salted to avoid skew.
    """
    known_documents_df = documents.select(*names(DOCUMENT_KEY), "document_date")
    orphans_df = salted_lookup(
        postings, known_documents_df, DOCUMENT_KEY, "journal_id", "left_anti"
    )
    unmatched_df = materialise(
        orphans_df.withColumnRenamed("document_id", "booked_as"), "strays"
    )
    same_journal_df = lookup(
        postings,
        unmatched_df.select(names(_JOURNAL_KEY)).distinct(),
        _JOURNAL_KEY,
        "left_semi",
    )
    document_aggs = (f"min({name}) AS {name}" for name in _MATCHED_DOCUMENT_COLUMNS)
    candidates_df = aggregate_by(
        lookup(same_journal_df, known_documents_df, DOCUMENT_KEY, "inner"),
        _JOURNAL_KEY,
        "count(*) AS documents",
        *document_aggs,
    )
    enriched_df = lookup(
        unmatched_df,
        candidates_df.filter("documents = 1").drop("documents"),
        _JOURNAL_KEY,
    )
    return assign(enriched_df, likeness=_MATCH_KEY, posting=_POSTING_KEY)


def find_unposted_documents(postings: DataFrame, documents: DataFrame) -> DataFrame:
    posted_keys_df = postings.select(names(DOCUMENT_KEY)).distinct()
    return assign(
        documents.join(posted_keys_df, names(DOCUMENT_KEY), "left_anti"),
        likeness=_MATCH_KEY,
    )


_MATCH_INPUTS = [JOURNAL_POSTINGS, SUBLEDGER_DOCUMENTS]
UNMATCHED_JOURNALS = Table(
    "stray_journals",
    find_stray_journals,
    _MATCH_INPUTS,
    key="likeness, posting",
    keep=Materialization.ALWAYS,
)
UNPOSTED_DOCUMENTS = Table(
    "unposted_documents",
    find_unposted_documents,
    _MATCH_INPUTS,
    key=DOCUMENT_KEY,
    keep=Materialization.ALWAYS,
)


def _match_journals_to_documents(
    match_keys: str, journals_df: DataFrame, documents: DataFrame
) -> DataFrame:
    pairs_df = match_fifo(
        match_keys,
        supply=Queue(journals_df, "journal_date", "array(journal_id, booked_as)"),
        demand=Queue(documents, "document_date", "array(document_id)"),
    )
    return pairs_df.select(
        "likeness", "supply.posting", "demand.document_id", "demand.document_date"
    )


def match_stray_journals(postings: DataFrame, unposted: DataFrame) -> DataFrame:
    """Match postings not resolved within their own journal to unposted documents by type, party and amount.

    Same-day pairs are matched first. Remaining rows that share a match key, such as a customer's monthly invoices, are
    matched in date order as a heuristic. Rows without a known party are never matched.
    """
    unmatched_df = postings.filter("document_id IS NULL").drop(
        *_MATCHED_DOCUMENT_COLUMNS
    )
    candidates_df = unposted.filter(f"party_id <> {literal(UNASSIGNED)}")
    dated_df = assign(
        unmatched_df.filter("journal_date IS NOT NULL"), day="journal_date"
    )
    same_day_pairs_df = materialise(
        _match_journals_to_documents(
            "likeness, day", dated_df, assign(candidates_df, day="document_date")
        ),
        "same_day_pairs",
    )
    remaining_journals_df = unmatched_df.join(
        same_day_pairs_df, ["likeness", "posting"], "left_anti"
    )
    remaining_documents_df = candidates_df.join(
        same_day_pairs_df, ["likeness", "document_id"], "left_anti"
    )
    pairs_df = stack(
        same_day_pairs_df,
        _match_journals_to_documents(
            "likeness", remaining_journals_df, remaining_documents_df
        ),
    )
    candidate_counts_df = count_rows_by(
        "likeness", like_journals=unmatched_df, like_documents=candidates_df
    )
    status_conditions = {
        "Unmatched": "document_id IS NULL",
        "Same Day": "journal_date = document_date",
        "Only Candidate": "like_journals = 1 AND like_documents = 1",
    }
    match_results_df = lookup(
        unmatched_df.join(pairs_df, ["likeness", "posting"], "left"),
        candidate_counts_df,
        "likeness",
    )
    same_journal_df = assign(
        postings.filter("document_id IS NOT NULL"), status="'Same Journal'"
    )
    return stack(
        same_journal_df,
        assign(match_results_df, status=case_when(status_conditions, "By Date Order")),
    )


REMATCHED_JOURNALS = Table(
    "stray_journal_matches",
    match_stray_journals,
    [UNMATCHED_JOURNALS, UNPOSTED_DOCUMENTS],
    key="document_type, booked_as, journal_id",
    columns="""document_type string, booked_as string, journal_id string, journal_date date, party_id string,
        amount_gbp money, document_id string, document_date date, like_journals bigint, like_documents bigint,
        status string""",
)


def stray_journal_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each subledger posting that has no document, with its likely document and the rule that matched it."""
    return Warehouse(spark, source_dir).frame(REMATCHED_JOURNALS)
