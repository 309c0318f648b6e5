"""Column expressions for page URLs, API URLs and landed file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterhouse import settings


def build_page_url(
    ticker: Column | str, template: str = settings.PAGE_URL_TEMPLATE
) -> Column:
    """Build the URL of a ticker's public page. Spaces become ``%20``; nothing else is escaped."""
    return F.replace(_fill_template(template, ticker), F.lit(" "), F.lit("%20"))


def build_api_url(
    ticker: Column | str, template: str = settings.API_URL_TEMPLATE
) -> Column:
    """Build the API URL for a ticker's statements, with a placeholder for the API key.

    The fetcher substitutes the key at request time, so it never appears in a plan, log or table.
    """
    return _fill_template(template, F.lit(settings.API_KEY_PLACEHOLDER), ticker)


def build_object_key(
    ticker: Column | str, folder: str = settings.DOCUMENT_FOLDER
) -> Column:
    """Build the object key for a ticker's document.

    ``folder`` is used as a prefix as is, so it must include the trailing slash.
    """
    return F.concat(F.lit(folder), ticker, F.lit(settings.DOCUMENT_FILE_SUFFIX))


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def is_observation_file(path: Column | str) -> Column:
    """Check whether a file name matches the scraper's CSV naming convention."""
    name = base_name(path)
    return name.startswith(settings.OBSERVATION_FILE_PREFIX) & name.endswith(
        settings.OBSERVATION_FILE_SUFFIX
    )


def is_document_file(path: Column | str) -> Column:
    """Check whether a path has the file suffix of a landed API response."""
    return F.endswith(path, F.lit(settings.DOCUMENT_FILE_SUFFIX))


def ticker_from_file_name(path: Column | str) -> Column:
    """Extract the ticker from a document file name, or return null for any other file."""
    name = base_name(path)
    stem = F.left(name, F.length(name) - len(settings.DOCUMENT_FILE_SUFFIX))
    return F.when(is_document_file(path), stem)


def _fill_template(template: str, *values: Column | str) -> Column:
    """Substitute values for the ``%s`` placeholders. Any other percent sign is literal."""
    prefix, *suffixes = template.split("%s")
    if len(suffixes) != len(values):
        raise ValueError(f"{template!r} must have exactly {len(values)} %s slot(s)")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes):
        parts += [value, F.lit(suffix)]
    return F.concat(*parts)
