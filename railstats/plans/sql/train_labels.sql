-- uses: legs
SELECT train_number, train_label, train_class, n_legs FROM labels
