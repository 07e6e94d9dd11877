SELECT loan_id, user_id, year_of_loan * monthly_payment * 12 - total_loan AS total_money FROM loans
