"""The layout of a statement document.

::

    financials
      annuals | quarterly           reporting frequency
        "Fiscal Year": [...]        period labels (quarterly data uses the same key)
        "Preliminary": [...]        flags
        <section>
          <metric>: [...]           a series, aligned with the labels by position only
"""

from typing import NamedTuple

ROOT_KEY = "financials"
PERIOD_LABELS_KEY = "Fiscal Year"
PRELIMINARY_FLAGS_KEY = "Preliminary"

ANNUAL = "annuals"
QUARTERLY = "quarterly"
# The order matches the two tables on a ticker's page.
FREQUENCIES = (ANNUAL, QUARTERLY)

BALANCE_SHEET = "balance_sheet"
CASH_FLOW = "cashflow_statement"
INCOME = "income_statement"
PER_SHARE = "per_share_data_array"
VALUATION = "valuation_and_quality"
RATIOS = "valuation_ratios"
SECTIONS = (BALANCE_SHEET, CASH_FLOW, INCOME, PER_SHARE, VALUATION, RATIOS)

# Optional object alongside a frequency's sections, with one section per business segment.
SEGMENTS = "segment_figures"


class Statement(NamedTuple):
    """A (frequency, section) pair that is flattened into one wide table."""

    frequency: str
    section: str

    @property
    def table(self) -> str:
        return f"{self.frequency}_{self.section}"


STATEMENTS = tuple(
    Statement(frequency, section) for frequency in FREQUENCIES for section in SECTIONS
)
QUARTERLY_INCOME = Statement(QUARTERLY, INCOME)

# Metrics present in most documents, keyed by the column names used in reports.
# Statement tables infer their columns from the data and do not depend on this mapping.
STANDARD_METRICS = {
    BALANCE_SHEET: {
        "cash_equivalents": "Cash & Equivalents",
        "inventories": "Inventories",
        "customer_deposits": "Customer Deposits",
        "total_assets": "Total Assets",
        "long_term_debt": "Long-Term Debt",
        "total_liabilities": "Total Liabilities",
        "total_equity": "Total Equity",
    },
    CASH_FLOW: {
        "operating_cash_flow": "Operating Cash Flow",
        "capital_spending": "Capital Spending",
        "free_cash_flow": "Free Cash Flow",
        "dividends_paid": "Dividends Paid",
    },
    INCOME: {
        "revenue": "Revenue",
        "cost_of_sales": "Cost of Sales",
        "gross_profit": "Gross Profit",
        "net_interest_income": "Net Interest Income",
        "premiums_earned": "Premiums Earned",
        "operating_income": "Operating Income",
        "tax_rate_pct": "Tax Rate %",
        "net_income": "Net Income",
    },
    PER_SHARE: {
        "eps_diluted": "EPS (Diluted)",
        "book_value_per_share": "Book Value per Share",
        "closing_price": "Closing Price",
        "shares_outstanding_eop": "Shares Outstanding (EOP)",
    },
    VALUATION: {
        "market_cap": "Market Cap",
        "enterprise_value": "Enterprise Value",
        "quality_score": "Quality Score",
        "no_of_employees": "No. of Employees",
        "filing_date": "Filing Date",
    },
    RATIOS: {
        "pe_ratio": "P/E Ratio",
        "pb_ratio": "P/B Ratio",
        "dividend_yield_pct": "Dividend Yield %",
        "ev_to_sales": "EV-to-Sales",
    },
}


class Metric(NamedTuple):
    """The path (section and key) to a metric series within a frequency."""

    section: str
    key: str


METRICS = {
    name: Metric(section, key)
    for section, keys in STANDARD_METRICS.items()
    for name, key in keys.items()
}
