SELECT * FROM cleaned_expenses
