-- uses: purchase_lines
SELECT * FROM purchase_lines
