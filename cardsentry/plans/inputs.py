"""Typed inputs shared by the jobs, built lazily from one source folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import enrich
from cardsentry.session import cut_lineage, prepare
from cardsentry.sources import loaders
from cardsentry.sources.messages import decode_payment_messages, decode_scored_messages
from cardsentry.sources.regions import type_state_shapes
from cardsentry.sources.tables import read_source


class Inputs:
    """Lazily typed source tables of one data folder.

    Nothing is read until a property is used; each property is a lazy plan,
    so Catalyst still prunes columns and pushes filters into the scans.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self._kept = set()

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    def keep(self, *names: str) -> Inputs:
        """Store ``payments`` or ``labelled`` once, for jobs that read them several times.

        Otherwise each use parses the export, removes its repeats and joins the labels again.
        """
        for name in names:
            if name not in self._kept:
                setattr(self, name, cut_lineage(getattr(self, name)))
                self._kept.add(name)
        return self

    @cached_property
    def payments(self) -> DataFrame:
        return loaders.type_payments(self.raw("payments"))

    def payments_with(self, *columns: str) -> DataFrame:
        """Typed payments restricted to ``columns`` (plus ``id``), one row per id."""
        if "payments" in self._kept:
            return self.payments.select("id", *columns)
        return loaders.type_payments(self.raw("payments"), ["id", *columns])

    @cached_property
    def labels(self) -> DataFrame:
        return loaders.type_fraud_labels(self.raw("fraud_labels"))

    @cached_property
    def cardholders(self) -> DataFrame:
        return loaders.type_cardholders(self.raw("cardholders"))

    @cached_property
    def all_cards(self) -> DataFrame:
        return loaders.type_cards(self.raw("cards"))

    @cached_property
    def cards(self) -> DataFrame:
        """Cards as loaded: only those whose owner is a cardholder."""
        return loaders.owned_cards(self.all_cards, self.cardholders)

    @cached_property
    def merchants(self) -> DataFrame:
        return loaders.type_merchants(self.raw("merchants"))

    @cached_property
    def labelled(self) -> DataFrame:
        columns = [c for c in enrich.LABELLED_COLUMNS if c not in ("id", "is_fraud")]
        return enrich.labelled_payments(self.payments_with(*columns), self.labels)

    def labelled_with(self, *columns: str) -> DataFrame:
        """Labelled payments restricted to ``columns`` (plus ``id`` and ``is_fraud``)."""
        if "labelled" in self._kept:
            return self.labelled.select("id", *columns, "is_fraud")
        return enrich.labelled_payments(self.payments_with(*columns), self.labels)

    @cached_property
    def regions(self) -> DataFrame:
        return type_state_shapes(self.raw("state_shapes"))

    @cached_property
    def payment_events(self) -> DataFrame:
        return decode_payment_messages(self.raw("payment_messages"))

    @cached_property
    def scored_events(self) -> DataFrame:
        return decode_scored_messages(self.raw("scored_messages"))

    @cached_property
    def holdout(self) -> DataFrame:
        return self.raw("holdout_scores")


# Reference SQL (DuckDB) fragments: the typed tables, over the source tables as views.
TYPED_PAYMENTS_SQL = r"""
typed_payments AS (
  SELECT DISTINCT id,
         coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S.%g'),
                  try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS payment_time,
         client_id, card_id,
         TRY_CAST(regexp_replace(regexp_replace(amount, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g')
                  AS DECIMAL(12, 2)) AS amount,
         use_chip, merchant_id, merchant_city, merchant_state, TRY_CAST(zip AS INTEGER) AS zip,
         mcc, errors
  FROM payments
)"""

TYPED_CARDHOLDERS_SQL = r"""
typed_cardholders AS (
  SELECT id, current_age, retirement_age, birth_year, birth_month, gender, address, latitude,
         longitude,
         TRY_CAST(regexp_replace(regexp_replace(per_capita_income, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g')
                  AS INTEGER) AS per_capita_income,
         TRY_CAST(regexp_replace(regexp_replace(yearly_income, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g')
                  AS INTEGER) AS yearly_income,
         TRY_CAST(regexp_replace(regexp_replace(total_debt, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g')
                  AS INTEGER) AS total_debt,
         credit_score, num_credit_cards
  FROM cardholders
)"""

TYPED_ALL_CARDS_SQL = r"""
typed_all_cards AS (
  SELECT id, client_id, card_brand, card_type, card_number, expires, cvv, has_chip,
         num_cards_issued,
         TRY_CAST(regexp_replace(regexp_replace(credit_limit, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g')
                  AS DECIMAL(12, 2)) AS credit_limit,
         acct_open_date, year_pin_last_changed, card_on_dark_web
  FROM cards
)"""

TYPED_CARDS_SQL = TYPED_ALL_CARDS_SQL + """,
typed_cards AS (
  SELECT * FROM typed_all_cards WHERE client_id IN (SELECT id FROM cardholders)
)"""

TYPED_LABELS_SQL = """
typed_labels AS (
  SELECT id, CASE WHEN target = 'Yes' THEN 1 ELSE 0 END AS is_fraud FROM fraud_labels
)"""

LABELLED_PAYMENTS_SQL_CTE = TYPED_PAYMENTS_SQL + "," + TYPED_LABELS_SQL + """,
labelled AS (
  SELECT p.id, p.payment_time, p.client_id, p.card_id, p.merchant_id, p.amount, p.use_chip, p.mcc,
         p.merchant_state, p.zip, p.errors, l.is_fraud
  FROM typed_payments p JOIN typed_labels l ON p.id = l.id
)"""
