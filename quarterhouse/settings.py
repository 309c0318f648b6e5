"""Settings for the data vendor and the nightly run, used as default arguments by jobs."""

# Vendor URL templates. The page template takes the ticker; the API template takes the API key
# followed by the ticker.
PAGE_URL_TEMPLATE = "https://quotes.example/shares/%s/history"
API_URL_TEMPLATE = "https://api.example/%s/statements/%s"
API_KEY_PLACEHOLDER = "API_KEY"
MONTHLY_ALLOWANCE = 2000

# Scraper schedule, parallelism, retries and data selection.
RUN_START_HOUR = 23
SCRAPER_WORKERS = 3
MAX_FETCH_ATTEMPTS = 10
VISIT_GAP_SECONDS = 300
RECENT_PERIODS = 5
SCRAPED_METRIC = "SharesOutstanding(EOP)"

# Output file naming for the scraper and the fetcher.
OBSERVATION_FILE_PREFIX = "fundamental"
OBSERVATION_FILE_SUFFIX = ".csv"
DOCUMENT_FOLDER = "documents/"
DOCUMENT_FILE_SUFFIX = ".json"

# Widths of the label and metric columns in databases that the statement tables are copied to.
MAX_LABEL_LENGTH = 10
MAX_CELL_LENGTH = 20
