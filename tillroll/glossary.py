"""Column descriptions for the warehouse models, stored as column comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

COLUMN_DESCRIPTIONS = {
    # Invoice lines
    "invoice_no": "Invoice number. Credit notes start with C; 2727272727 if unknown.",
    "stock_code": "Product code. DOT, POST and D book carriage and rebates.",
    "description": "Product name as keyed; Unknown if there is none.",
    "quantity": "Units on the line, negative for returns.",
    "invoice_date": "Time of the invoice in UTC; 2227-01-01 if unknown.",
    "unit_price": "Price of one unit; 0 if unknown.",
    "customer_id": "The buyer; -1 for guests.",
    "country": "The buyer's country; Unknown if there is none.",
    "is_correction": "The line belongs to a credit note.",
    "sales_date": "Calendar day of the invoice.",
    "sales_time": "Time of day of the invoice as HH:mm:ss.",
    "sales_amount": "Quantity times unit price, unrounded.",
    "sales_month": "Month of the year, 1 to 12.",
    "sales_day_of_week": "Day of the week, from 1 for Sunday to 7 for Saturday.",
    # Returns
    "transaction_id": "Invoice number of the sale, or of the return if no sale matches.",
    "original_quantity": "Units of the sale line.",
    "returned_quantity": "Units of the return line, with their sign.",
    "original_amount": "Amount of the sale line.",
    "return_amount": "Amount of the return line, with its sign.",
    "match_type": "exact_match if customer, product, country and amount agree, else no_match.",
    "transaction_status": "matched_return for a pair; unmatched_return for any line left alone.",
    "is_return_processed": "A return was matched to some line of this invoice.",
    "total_invoices": "Rows of clean_sales in the country. Not a count of distinct invoices.",
    # Products and customers
    "total_orders": "Distinct invoice numbers, credit notes included.",
    "total_quantity_sold": "Units sold less units returned.",
    "total_revenue": "Revenue less refunds.",
    "total_items_purchased": "Units bought less units returned.",
    "total_spent": "Spending less refunds.",
    "first_purchase_date": "Time of the customer's earliest line.",
    "last_purchase_date": "Time of the customer's latest line.",
    "rfm_segment": "Segment by the tiers of recency, frequency and monetary value.",
    "recency": "Days from the customer's last invoice to the latest line of any customer.",
    "frequency": "Invoices with a positive net amount, without credit notes.",
    "monetary": "Net amount of all the customer's invoices.",
    # Invoices and calendar
    "unique_items": "Lines that have a product code. Not a count of distinct products.",
    "total_items": "Net units on the invoice.",
    "invoice_total": "Net amount of the invoice.",
    "sale_date": "Calendar day in UTC.",
    "sale_month": "Calendar month in UTC as yyyy-MM.",
    "orders_count": "Distinct invoice numbers in the period, credit notes included.",
    "unique_customers": "Distinct customers in the period; all guests count as one.",
    "items_sold": "Net units in the period.",
    "daily_revenue": "Net revenue of the day.",
    "monthly_revenue": "Net revenue of the month.",
}


def with_column_comments(df: DataFrame) -> DataFrame:
    """Add comment metadata to each documented column, for display in catalogs and dashboards."""
    return df.select(
        *[
            (
                col(name).alias(name, metadata={"comment": COLUMN_DESCRIPTIONS[name]})
                if name in COLUMN_DESCRIPTIONS
                else name
            )
            for name in df.columns
        ]
    )
