-- A bundle's probability for the map inputs.
1 / (1 + exp(-(meta_bias + list_sum(list_transform(learners, lambda learner:
    learner.weight / (1 + exp(-list_sum(list_transform(learner.trees, lambda tree:
        tree.leaves[1 + list_sum(list_transform(tree.slots, lambda slot, level:
            CASE WHEN inputs[features[slot + 1]] > tree.cuts[level] THEN 1 << (level - 1) ELSE 0 END))::INT])))))))))
