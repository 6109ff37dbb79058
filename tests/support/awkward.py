"""Edge-case input tables. All data, including the malformed records, is synthetic."""

from datetime import date

from tests.support.inputs import (
    parse_utc,
    catalog_call,
    line,
    page,
    point,
    social_response,
    request,
    review,
    review_call,
    snapshot,
    watched_product,
    weekly_points,
)

NBSP = "\N{NO-BREAK SPACE}"
SHARED_LINK = "https://shop.example/p/shared"
PRICE_PATTERN = r"from \$([0-9][0-9,]*(?:\.[0-9]{2})?)"

BRAND_RULES = [
    (30, r"\bZeta\b|\bZ[- ]?Line\b", "Zeta"),
    (10, r"\bAcme\b", "Acme"),
    (20, r"\bЗвук\b", "Звук"),
    (40, r"\bBig Box\b|\bAcme[- ]Pro\b", "Big Box"),
    (50, r"\bNever\b", "Zeta"),
]
WEIGHTS = [
    ("bad", 900, 0, -400),
    ("fine", 0, 700, 100),
    ("good", -300, 0, 800),
    ("плохо", 1200, -100, -100),
    ("either", 0, 500, 500),
]

FEED = [
    line(
        5,
        "₹1,02,999",
        name="Zeta case for Acme",
        link=SHARED_LINK,
        actual_price="₹2,00,000",
    ),
    line(2, "₹16,000", name="ab", link=SHARED_LINK),
    line(
        9,
        "₹50,000",
        link=f"{NBSP}{SHARED_LINK.upper()}\n",
        scraped_at=parse_utc("2025-07-31T23:59:59"),
    ),
    line(10, "₹1,02,999", link=SHARED_LINK, scraped_at=parse_utc("2025-06-01")),
    line(11, "₹7", link=SHARED_LINK),
    line(12, "₹1,02,999", link=SHARED_LINK, scraped_at=parse_utc("2025-09-30T23:00")),
    line(20, "₹0", actual_price="₹500"),
    line(21, "N/A", actual_price="₹120,000", review_rating="4,3", no_of_ratings="1.2K"),
    line(22, "1.2.3", review_rating="4.2d"),
    line(
        23,
        "Rs. 1,299",
        review_rating=f" -4.{NBSP}",
        main_category="/",
        sub_category=" ",
    ),
    line(24, "-499", main_category=None, sub_category=" Cables ", no_of_ratings="none"),
    line(25, "0.0001"),
    line(26, None, name=None, link=None),
    line(27, "₹50,000", name=None),
    line(30, "₹16,000", name=" Acme Pro mini", link=None, actual_price="₹20,000"),
    line(31, "₹16,000", name="ACME PRO MINI\t", link=" "),
    line(32, "₹16,001", name="Acme Pro mini", link="", actual_price="₹1"),
    line(
        33, "₹16,000", name="acme pro mini", actual_price="₹32,000", review_rating="5"
    ),
    line(34, "₹9", name="    ", link=None),
    line(35, "₹9", name="    ", link=None),
    line(40, "₹50,000", name="x" * 600 + " Звук", main_category="Audio"),
    line(41, "₹120,000", name='чехолAcme "quoted",\nsecond line \\ 🔥'),
    line(42, "₹300,000", name="zline 🔥ЗВУК"),
    line(43, "₹80", name="Z-Line cable", link="https://flat_api.example/7"),
    line(44, "₹81", name="Big Box fan", link="https://store.example/slate"),
]

_CATEGORY_API_PRODUCTS = [
    {
        "id": 1,
        "title": "Acme Pro mini",
        "price": 160,
        "brand": " ",
        "reviews": [{}, {"a": 1}],
    },
    {"id": 2, "title": "Skipped", "price": 0},
    {
        "id": 3,
        "title": "Zeta hub",
        "price": " 12.5 ",
        "brand": " acme ",
        "reviews": "1,204",
    },
    {"id": 4, "title": "Wordy", "price": "$5"},
    {
        "title": "No id",
        "price": 1e2,
        "rating": "4.5",
        "reviews": {"total": 9},
        "brand": "Unknown",
    },
    {"id": 6, "title": None, "price": 3, "rating": "unrated", "reviews": 17},
]
_PAGED_API_PRODUCTS = [
    {
        "id": 1,
        "title": "Z-Line cable",
        "price": 0.8,
        "category": {"name": "ELECTRONICS"},
    },
    {
        "id": 2,
        "title": "Slug",
        "price": "2",
        "category": {"name": "", "slug": "electronics"},
    },
    {"id": 3, "title": "Plain text", "price": 2, "category": "electronics"},
    {"id": 4, "title": "Padded", "price": 2, "category": {"name": "electronics "}},
    {"id": 5, "title": "Number", "price": 2, "category": 7},
]
_FLAT_API_PRODUCTS = [
    {"id": 7, "title": "Z-Line cable", "price": 3, "category": "Consumer Electronics"},
    {"id": 8, "title": "Rake", "price": 3, "category": "electric"},
    {
        "id": 9,
        "title": "Zeta hub",
        "price": 12.5,
        "category": "electronic",
        "rating": {"rate": 4},
    },
    {
        "id": 10,
        "title": "Amp",
        "price": 9,
        "category": "electronics",
        "rating": {"count": "1,5"},
    },
    {"id": 11, "title": "Uncategorised", "price": 9},
]
CATALOG = [
    catalog_call(
        1,
        "category_api",
        {"products": _CATEGORY_API_PRODUCTS},
        request_category="laptops",
    ),
    catalog_call(
        2,
        "category_api",
        {"products": _CATEGORY_API_PRODUCTS[:1]},
        fetched_at=parse_utc("2025-05-05"),
    ),
    catalog_call(
        3, "category_api", {"products": _CATEGORY_API_PRODUCTS}, http_status=500
    ),
    catalog_call(
        4, "category_api", '{"products": [{"id": 9, "title": "Cut", "price": 1}, {"i'
    ),
    catalog_call(
        5, "category_api", '{"products": [{"id": 9, "title": "Tail", "price": 1}]} <p>'
    ),
    catalog_call(6, "category_api", _CATEGORY_API_PRODUCTS),
    catalog_call(7, "paged_api", _PAGED_API_PRODUCTS),
    catalog_call(8, "paged_api", _PAGED_API_PRODUCTS[0]),
    catalog_call(9, "flat_api", _FLAT_API_PRODUCTS, fetched_at=parse_utc("2025-05-06")),
    catalog_call(10, "flat_api", None, http_status=None),
    catalog_call(11, "other_api", _FLAT_API_PRODUCTS),
]

SNAPSHOTS = [
    snapshot(1, "2025-07-03", rates={"KZT": 450, "INR": 90}),
    snapshot(2, "2025-08-01T12:00", rates={"KZT": 480, "INR": 80}),
    snapshot(3, "2025-08-01T12:00", rates={"KZT": 400, "INR": 100}),
    snapshot(
        4, "2025-08-01T12:01", rates={"KZT": 500, "INR": 1e2, "EUR": 0, "GBP": "1"}
    ),
    snapshot(5, "2025-09-01", rates={"KZT": "600", "INR": 100}),
    snapshot(6, "2025-09-02", rates={"KZT": 600, "INR": 0}),
    snapshot(7, "2025-09-03", http_status=503),
    snapshot(8, "2025-09-04", body='{"rates": {"KZT": 600, "INR": 100}'),
    snapshot(9, "2025-07-10", rates={"KZT": 420, "INR": 60}),
]

WATCHED = [
    watched_product(2, "https://store.example/slate", PRICE_PATTERN),
    watched_product(4, "https://store.example/pair", r"max (\S+)", PRICE_PATTERN),
    watched_product(3, "https://store.example/pair", r"mini \$(\d+)"),
    watched_product(5, "https://store.example/unfetched", PRICE_PATTERN),
]
PAGES = [
    page(
        1,
        "https://store.example/slate",
        "<script>from $1</script>From <b>&#36;1,299.50</b>",
    ),
    page(2, "https://store.example/pair", "Max soon, from&nbsp;$700. Mini $300"),
    page(3, "https://store.example/pair", "Max 0 from $700. Mini $310"),
    page(4, "https://store.example/slate", None),
    page(5, "https://store.example/slate", "From $5", http_status=404),
    page(6, "https://store.example/unwatched", "Sold out"),
    page(7, "https://store.example/unwatched", None, http_status=None),
]

_DIRECTORY_REVIEWS = [
    {
        "text": f" good{NBSP}",
        "rating": "5",
        "date_created": "",
        "created_at": "2024-01-05",
    },
    {"text": NBSP, "rating": 1},
    {"text": "bad\nreally", "rating": "good", "date_created": "2024-02-30", "url": "u"},
    {"text": "fine", "rating": 7.5, "created_at": ""},
]
_MAPS_REVIEWS = [
    {"text": "good", "time": 1700000000, "rating": 4},
    {"text": "good", "time": 0, "relative_time_description": "a week ago"},
    {"text": "good", "time": "0"},
    {"text": "good", "time": ""},
]
RESPONSES = [
    review_call(
        1,
        "directory",
        {"result": {"items": _DIRECTORY_REVIEWS}, "items": [{"text": "ignored"}]},
    ),
    review_call(
        1,
        "directory",
        {"result": {"items": _DIRECTORY_REVIEWS}, "items": [{"text": "ignored"}]},
    ),
    review_call(
        2,
        "directory",
        {"result": {"items": []}, "items": _DIRECTORY_REVIEWS},
        collected_at=parse_utc("2024-12-31"),
    ),
    review_call(
        3, "maps", {"result": {"url": "place", "rating": 1, "reviews": _MAPS_REVIEWS}}
    ),
    review_call(4, "maps", {"message": "slow down"}),
    social_response(5, "плохо 🙁", "плохо 🙁", ""),
    social_response(6, "lost", http_status=429),
    review_call(7, "social", '{"data": [{"text": "cut'),
    review_call(7, "social", '{"data": [{"text": "cut'),
    review_call(8, "forum", {"data": [{"text": "unknown source"}]}),
]

REVIEWS = [
    review(
        1, "BAD, bad service; late courier", 1, created_at="2025-01-01T00:30:00+05:00"
    ),
    review(2, "good price", "4.0", created_at="1738368000"),
    review(3, "Плохо: ремонт дорого", 2.5, created_at=" 1738368000000 "),
    review(4, "either", 3, created_at="20250415"),
    review(5, "🙂", "five", created_at="3 weeks ago"),
    review(6, "word " * 512 + "good delivery", 9, created_at="2025-02-30"),
    review(7, NBSP, 1),
    review(8, None, 5),
    review(9, "good " * 500, 5, competitor=None, source=None),
    review(10, 'fine, "quoted"\n\\', " 3 ", competitor="all", created_at=None),
    review(
        11, "bad", competitor="unknown", source="social", created_at="2024-12-31 23:59"
    ),
    review(12, "bad", competitor="acme store ", created_at="2025-01-03T25:10:00"),
]
KEYWORDS = [
    ("service", "Serv"),
    ("service", "serv"),
    ("delivery", "courier"),
    ("delivery", "deliver"),
    ("warranty", "ремонт"),
    ("quality", "ремонт"),
    ("price", "c.st"),
    ("mood", "🙂"),
]

REQUESTS = [
    request(
        1,
        "M",
        term="Acme смартфон",
        start_date=date(2020, 1, 2),
        end_date=date(2020, 12, 1),
    ),
    request(2, "monthly", term=" ACME / Смартфон! "),
    request(3, "w", term="📱+", geo=""),
    request(4, term="құлаққап Zeta"),
    request(5),
    request(6),
    request(7),
    request(8),
]
POINTS = [
    point(1, "2020-01-01", 99),
    point(1, "2020-01-05", 10),
    point(1, "2020-01-05", 10),
    point(1, "2020-01-12", 50, parse_utc("2025-01-01")),
    point(1, "2020-01-12", 21),
    point(1, "2020-02-02", 70, parse_utc("2025-01-01")),
    point(1, "2020-02-02", None),
    point(1, "2020-06-07", None),
    point(1, "2020-06-07", 5),
    point(1, "2020-12-01", None),
    point(1, "2020-12-02", 99),
    *weekly_points(2, [(week * week) % 41 for week in range(130)]),
    *weekly_points(3, [0] * 12),
    *weekly_points(4, [3, None, 9, 4, 4, 12, 1, 8, 30, 2, None]),
    *weekly_points(5, [0, 100] * 15),
    *weekly_points(6, [None]),
    *weekly_points(7, [42]),
    *weekly_points(99, [1, 2, 3]),
]

TABLES = {
    "listing_feed": FEED,
    "catalog_responses": CATALOG,
    "watched_products": WATCHED,
    "store_pages": PAGES,
    "fx_snapshots": SNAPSHOTS,
    "brand_rules": BRAND_RULES,
    "review_responses": RESPONSES,
    "raw_reviews": REVIEWS,
    "sentiment_weights": WEIGHTS,
    "topic_keywords": KEYWORDS,
    "trend_requests": REQUESTS,
    "interest_points": POINTS,
}
