SELECT * FROM mcc_dict
