{{train_model}}
