"""The feed's pagination and retry settings, shared by the download and its audit."""

PAGE_SIZE = 50_000
TIMEOUT_SECONDS = 60
TOKEN_HEADER = "X-App-Token"

# The record id field, and the pattern that a valid id or count must match.
ID_FIELD = ":id"
LONG_PATTERN = "[0-9]{1,18}"

HTTP_OK = 200

# HTTP statuses that trigger a retry. Requests with no response or an unparseable body are also
# retried. Any other status is final.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

# Delay before each request attempt, in seconds.
BACKOFF_SECONDS = (0, 1, 2, 4, 8)
MAX_ATTEMPTS = len(BACKOFF_SECONDS)
