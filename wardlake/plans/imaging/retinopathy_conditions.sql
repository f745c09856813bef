SELECT patient_id, condition_text FROM conditions WHERE contains(condition_text, 'retinopathy')
