WITH flagged_codes AS @with_special_flag(@input),
customers_filled AS @with_customer(flagged_codes),
countries_filled AS @with_country(customers_filled),
dates_filled AS @with_date(countries_filled)
SELECT * FROM @with_price(dates_filled)
