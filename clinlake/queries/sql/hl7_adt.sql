SELECT * FROM {{hl7_movements}}
