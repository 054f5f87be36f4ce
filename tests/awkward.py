"""Synthetic shop data with edge cases in every column and about a third of rows on one hot key."""

import math
import random

_BATCHES = ["20240201_020000", "20240301_020000", "20240801_020000", "20250101_020000"]
_DAYS = [f"2024-{month:02d}-{day:02d}" for month in range(1, 13) for day in (1, 2, 28)]
_DATES = [
    *_DAYS,
    "2024-10-31",
    "2024-02-30",
    "2024-3-5",
    " 2024-03-05",
    "2024-03-05\n",
    "",
    None,
]
_AMOUNTS = [
    *[
        "0.1",
        "0.2",
        "999.7",
        "1000",
        "2,500.00",
        "2500",
        "1e2",
        "-49.0",
        "+7.",
        ".5",
        "100.005",
    ],
    *[
        "\t12.5\xa0",
        "Rs.40",
        "Rs. 1,150.00",
        "rs.3",
        "12d",
        "NaN",
        "Infinity",
        "",
        None,
    ],
]
_DESCRIPTIONS = [
    "<b>A.</b> <br/> B.",
    "a < b",
    "<>x<y\n>",
    "<<p>>",
    " <p> ",
    "&amp;",
    None,
]
_RETURN_REASONS = [
    'said "no", twice',
    "a\nb",
    "a\r\nb\rc",
    " pad ",
    "back\\",
    "#1",
    "é",
    "",
    None,
]
_TIMESTAMPS = [
    *[f"{day}T10:00:00" for day in _DAYS],
    *["2024-12-01T00:00:00", "2024-12-01 00:00:00.000001", "2024-12-01T05:30:00+05:30"],
    *[
        "2024-11-24",
        "2024-11-23T23:59:59Z",
        "2024-11-28 09:15",
        "2024-11-27T01:00:00-0800",
    ],
    *["1733011200", "1733011200.5", " 1732900000.25 ", "1000000000", "1733011200000"],
    *["2024-02-30T00:00:00", "2024", "NaT", "", None],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every source table that SQL can read."""
    rng = random.Random(seed)

    def make_skewed_keys(prefix: str, count: int) -> list:
        return (
            [f"{prefix}{n}" for n in range(count)]
            + [f"{prefix}0"] * (count // 2)
            + [None, ""]
        )

    def sample_rows(size: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in choices.items()}
            for _ in range(size)
        ]

    customers = make_skewed_keys("C", 60)
    orders = make_skewed_keys("O", 150)
    products = make_skewed_keys("P", 25)
    promos = make_skewed_keys("M", 5)
    prices = [0.1, 0.2, 19.99, 250.0, 0.0, -5.0, math.nan, None]
    return {
        "shop_customers": sample_rows(
            150,
            customer_id=customers[5:],
            full_name=["o'NEL-éva 3rd", "  ÑU  mc_x", "ann", "Ann", "", None],
            email=["a@shop.example", " a@shop.example", "b@shop.example", "", None],
            city=["Pune", "pune", "", None],
            signup_date=[
                "2023-03-05",
                "5-3-2023",
                "03/05/2023",
                " 9-12-2024 ",
                "31-02-2024",
                None,
            ],
            segment=["premium", "regular", "occasional", "Premium", "", None],
            batch_id=_BATCHES,
        ),
        "shop_orders": sample_rows(
            600,
            order_id=orders,
            customer_id=customers,
            order_date=_DATES,
            status=[
                "placed",
                "in_transit",
                "void",
                "Canceled",
                "Cancelled",
                "void ",
                "",
                None,
            ],
            total_amount=_AMOUNTS,
            ship_date=["2024-05-05", "", None],
            promo_id=[*promos, None, None, "M99"],
            batch_id=_BATCHES,
        ),
        "order_items": sample_rows(
            500,
            order_item_id=make_skewed_keys("L", 400),
            order_id=orders[20:],
            product_id=products,
            quantity=[1, 2, 3, 10, 0, -2, None],
            unit_price=prices,
            batch_id=_BATCHES,
        ),
        "products": sample_rows(
            45,
            product_id=products[3:],
            product_name=["lamp", " lamp\t", "\xa0kettle\u2003", "", None],
            description=_DESCRIPTIONS,
            category_id=[1, 2, 2**60, None],
            category_name=[*"ABCDEFGHIJKL", "a", "", None],
            price=prices,
            batch_id=_BATCHES,
        ),
        "inventory": sample_rows(
            120,
            inventory_id=make_skewed_keys("I", 80),
            product_id=products,
            warehouse_id=["WH-1", "WH-1 ", "\u3000WH-2", None],
            stock_qty=[*range(1, 40, 3), 0, -5, 2**31 - 1, None],
            last_updated=_DATES,
            batch_id=_BATCHES,
        ),
        "order_returns": sample_rows(
            200,
            return_id=make_skewed_keys("R", 120),
            order_id=orders,
            customer_id=[*customers, *[None] * 40],
            return_date=_DATES,
            refund_amount=_AMOUNTS,
            reason=_RETURN_REASONS,
            batch_id=_BATCHES,
        ),
        "clickstream_events": 2
        * sample_rows(
            700,
            event_id=make_skewed_keys("E", 300),
            customer_id=customers,
            product_id=products,
            event_type=[
                "veiw",
                "clck",
                "view",
                "add_to_cart",
                "purchase",
                "PURCHASE",
                None,
            ],
            session_id=make_skewed_keys("S", 8),
            raw_timestamp=_TIMESTAMPS,
            cart_value=prices,
            batch_id=_BATCHES,
        ),
        "promotions": sample_rows(
            14,
            promo_id=promos,
            promo_name=['Big, "Bold" Days', "N/A", "two\nlines", None],
            start_date=_DATES,
            end_date=_DATES,
            discount_pct=["15%", " 7.5 % ", "20", "tbd", None],
            promo_code=["004217", " X ", "NULL", ""],
        ),
        "prediction_log": sample_rows(
            400,
            customer_id=customers,
            prediction_date=[19_800, 19_830],
            predicted_value=[0, 1, 0, 1, 2, None],
            confidence_score=[0.1, 0.5, 0.5, 0.9, 0.0, -0.0, math.nan, None],
            model_version=["v0", "v1", "V1"],
            actual_value=[0, 1, 0, 1, -1, None],
        ),
        "review_files": [
            {"file_path": f"reviews/{name}", "file_text": text}
            for name, text in {
                "C1_P1_2024-01-01.txt": "Très bien! बहुत अच्छा",
                "C1_P1_2024-01-01_copy.txt": "It's GOOD, good &amp; 42 x good_buy 😊",
                "C2.txt_P2_soon.txt": "très a𝐀b",
                "__.txt": "",
                "draft_1.txt": "the draft",
                "C3_P3_2024-01-01.txt.bak": "ignored",
                "C4_P4_2024-01-01.TXT": "ignored",
            }.items()
        ],
        "feed_files": [
            {"file_path": path, "file_bytes": text.encode()}
            for path, text in {
                "product_catalogue/a.csv": '\ufeffP1;n;1;2;s\r\n \t\rP2,"n,N/A,NULL, s \n\nP3,n,1',
                "product_catalogue/b.csv": "P4,n,1,2,A, B\n,,,,\n,,,,,\nP1,n,null,n/a,s\n",
                "product_catalogue/empty.csv": "",
                "product_catalogue/old/c.csv": "P9,n,1,2,s",
            }.items()
        ],
    }
