-- label, prediction, n_rows: held-out count vectors per true label and predicted label.
SELECT label, prediction, count(*)::BIGINT AS n_rows FROM ({{naive_bayes_test_predictions}}) GROUP BY label, prediction
