"""End-to-end tests of a five-customer sample shop, built from CSV, against hand-computed values."""

from datetime import date

import pytest

from tallyhouse.jobs.scheduled import full_build_job
from tallyhouse.plans.project import Project
from tests.support import write_input_files

# The sample shop's customers, orders, web events and demographics.
CUSTOMERS = """\
customer_id,first_name,last_name,email,created_at
1,John,Doe,john.doe@example.com,2024-01-15
2,Jane,Smith,jane.smith@example.com,2024-02-20
3,Bob,Wilson,bob.wilson@example.com,2024-03-10
4,Alice,Brown,alice.brown@example.com,2024-04-05
5,Charlie,Davis,charlie.davis@example.com,2024-05-12
"""
ORDERS = """\
order_id,customer_id,order_date,amount,status
101,1,2024-06-01,150.00,completed
102,2,2024-06-02,200.50,completed
103,1,2024-06-05,75.25,completed
104,3,2024-06-10,320.00,pending
105,4,2024-06-15,89.99,completed
106,2,2024-06-20,450.00,shipped
107,5,2024-06-25,125.75,completed
108,1,2024-07-01,99.00,completed
"""
EVENTS = [
    (1, 1, "page_view", "/products", "2024-06-01 10:00:00"),
    (2, 1, "add_to_cart", "/products/1", "2024-06-01 10:05:00"),
    (3, 2, "page_view", "/products", "2024-06-02 14:00:00"),
    (4, 2, "purchase", "/checkout", "2024-06-02 14:30:00"),
    (5, 3, "page_view", "/home", "2024-06-10 09:00:00"),
    (6, 4, "page_view", "/products", "2024-06-15 11:00:00"),
    (7, 4, "add_to_cart", "/products/5", "2024-06-15 11:10:00"),
    (8, 5, "page_view", "/home", "2024-06-25 16:00:00"),
    (9, 5, "purchase", "/checkout", "2024-06-25 16:45:00"),
    (10, 1, "purchase", "/checkout", "2024-07-01 12:00:00"),
]
DEMOGRAPHICS = [
    (1, "US", "CA", "25-34", "male", 85000),
    (2, "US", "NY", "35-44", "female", 120000),
]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Run SQL against the built warehouse in a new session, returning each row as a string."""
    input_dir = tmp_path_factory.mktemp("shop")
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    (input_dir / "raw_customers.csv").write_text(CUSTOMERS)
    (input_dir / "raw_orders.csv").write_text(ORDERS)
    write_input_files(
        input_dir,
        web_events=EVENTS,
        customer_demographics=DEMOGRAPHICS,
        product_catalog=[],
    )
    full_build_job(spark, str(input_dir), output_dir, as_of=date(2024, 7, 2))

    reader_session = spark.newSession()
    Project(reader_session, str(input_dir), output_dir).attach()
    return lambda query: [
        " ".join(map(str, row)) for row in reader_session.sql(query).collect()
    ]


def test_order_details(ask):
    query = """
        SELECT days_from_signup_to_order, region
        FROM int_customer_order_details ORDER BY order_id"""
    assert ask(query) == [
        "138 CA",
        "103 NY",
        "142 CA",
        "92 None",
        "71 None",
        "121 NY",
        "44 None",
        "168 CA",
    ]


def test_lifetime_value(ask):
    query = """
        SELECT * EXCEPT (first_name, last_name, email, signup_date)
        FROM analytics.customer_lifetime_value ORDER BY customer_id"""
    assert ask(query) == [
        "1 3 324.25 108.08333333333333 2024-06-01 2024-07-01 30 324.25 4 4 5 1.0 4.20 platinum",
        "2 2 650.50 325.25 2024-06-02 2024-06-20 18 200.50 3 5 3 0.5 3.90 gold",
        "3 1 320.00 320.0 2024-06-10 2024-06-10 0 0.00 2 4 1 0.0 2.70 silver",
        "4 1 89.99 89.99 2024-06-15 2024-06-15 0 89.99 2 2 5 1.0 2.60 silver",
        "5 1 125.75 125.75 2024-06-25 2024-06-25 0 125.75 2 2 5 1.0 2.60 silver",
    ]


def test_tier_report(ask):
    assert ask(
        "SELECT * FROM analytics.customer_scoring_report ORDER BY total_revenue DESC"
    ) == [
        "gold 1 3.0 5.0 3.0 650.5 650.50",
        "silver 3 2.0 2.67 3.67 178.58 535.74",
        "platinum 1 4.0 4.0 5.0 324.25 324.25",
    ]


def test_customer_totals_and_segments(ask):
    query = """
        SELECT days_since_signup, email_domain, total_revenue, customer_segment, purchase_frequency
        FROM analytics.customer_orders NATURAL JOIN analytics.customer_segments
        ORDER BY customer_id"""
    assert ask(query) == [
        "169 example.com 324.25 medium_value frequent",
        "133 example.com 650.50 high_value occasional",
        "114 example.com 320.00 medium_value occasional",
        "88 example.com 89.99 low_value occasional",
        "51 example.com 125.75 low_value occasional",
    ]


def test_daily_summary(ask):
    assert ask("SELECT * FROM analytics.order_summary ORDER BY order_date DESC") == [
        "2024-07-01 1 1 99.00 99.0 1 0 0 0 0 1",
        "2024-06-25 1 1 125.75 125.75 1 0 0 0 1 0",
        "2024-06-20 1 1 450.00 450.0 0 0 1 1 0 0",
        "2024-06-15 1 1 89.99 89.99 1 0 0 0 0 1",
        "2024-06-10 1 1 320.00 320.0 0 1 0 1 0 0",
        "2024-06-05 1 1 75.25 75.25 1 0 0 0 0 1",
        "2024-06-02 1 1 200.50 200.5 1 0 0 0 1 0",
        "2024-06-01 1 1 150.00 150.0 1 0 0 0 1 0",
    ]


def test_web_activity(ask):
    assert ask("SELECT * FROM stg_customer_web_activity ORDER BY customer_id") == [
        "1 2024-06-01 10:00:00 2024-07-01 12:00:00 3 1 1 1 True",
        "2 2024-06-02 14:00:00 2024-06-02 14:30:00 2 1 0 1 True",
        "3 2024-06-10 09:00:00 2024-06-10 09:00:00 1 1 0 0 False",
        "4 2024-06-15 11:00:00 2024-06-15 11:10:00 2 1 1 0 False",
        "5 2024-06-25 16:00:00 2024-06-25 16:45:00 2 1 0 1 True",
    ]
