-- 'Listlambda a, b: List(c), confidence 0.8' per rule, the confidence as its shortest decimal.
SELECT 'List(' || array_to_string(antecedent, ', ') || ') -> List(' || consequent[1] || '), confidence ' || CAST(confidence AS VARCHAR) AS line
FROM ({{basket_rules}})
