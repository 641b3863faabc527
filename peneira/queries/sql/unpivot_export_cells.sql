WITH $invoice_cells
SELECT line_id, col_name, value AS cell_text, value != raw AS was_padded FROM cells WHERE value IS NOT NULL
