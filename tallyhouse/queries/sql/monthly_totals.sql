SELECT * FROM monthly_cells
